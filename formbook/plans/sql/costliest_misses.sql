SELECT h.season,
       (row_number() OVER (PARTITION BY h.season ORDER BY pick_probability DESC, game_id))::INT AS place,
       game_id, pred_winner, pick_probability, -margin AS lost_by
FROM {{scored_history}} h JOIN {{result_log}} USING (game_id)
WHERE team = pred_winner AND margin < 0
QUALIFY place <= 10
