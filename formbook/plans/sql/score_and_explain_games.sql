WITH frame AS {{training_frame}}
SELECT game_id, p_home, pred_winner, pick_probability, feature AS top_feature, contribution AS top_contribution
FROM {{scored}} JOIN {{contributions}} USING (game_id)
QUALIFY row_number() OVER (PARTITION BY game_id ORDER BY if(p_home >= 0.5, -contribution, contribution), feature) = 1
