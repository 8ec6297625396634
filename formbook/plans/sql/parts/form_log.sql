-- Both sides of each regular-season game, with form and rest across seasons.
SELECT *,
       (count(*) OVER recent)::INT AS prior_games,
       coalesce(sum(win) OVER recent, 0)::INT AS prior_wins,
       coalesce(avg(win) OVER recent, 0) AS prior_win_pct,
       coalesce(avg(margin) OVER recent, 0) AS prior_pdpg,
       lag(game_id) OVER in_order AS previous_game_id,
       coalesce(date_sub('day', lag(game_time) OVER in_order, game_time), 14)::INT AS days_rest
FROM {{regular_log}}
WINDOW in_order AS (PARTITION BY team ORDER BY game_time NULLS LAST, side DESC, game_id),
       recent AS (in_order ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING)
