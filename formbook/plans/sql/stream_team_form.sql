WITH chosen AS (
    SELECT * FROM {{current_states}}
    WHERE game_type = 'REG' AND home_score + away_score IS NOT NULL AND game_time IS NOT NULL
)
SELECT team, count(*)::INT AS recent_games, avg(win) AS recent_win_pct_3, avg(margin) AS recent_pdpg_3,
       arg_min(game_id, age) AS last_game_id, arg_min(game_time, age) AS last_game_time
FROM (
    SELECT *, row_number() OVER (PARTITION BY team ORDER BY game_time DESC, side, game_id DESC) AS age
    FROM {{both_sides}}
)
WHERE age <= 3
GROUP BY team
