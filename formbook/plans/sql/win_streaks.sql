WITH numbered AS (
    SELECT team, game_id, win, count(*) OVER (PARTITION BY team) AS games,
           row_number() OVER (PARTITION BY team ORDER BY game_time, side DESC, game_id) AS position
    FROM {{result_log}} WHERE game_time IS NOT NULL
),
streaks AS (
    SELECT team, count(*) AS length, arg_min(game_id, position) AS first_game_id,
           arg_max(game_id, position) AS last_game_id, max(position) AS ends_at
    FROM (
        SELECT *, position - row_number() OVER (PARTITION BY team ORDER BY position) AS island
        FROM numbered WHERE win = 1
    )
    GROUP BY team, island
)
SELECT t.team, t.games, coalesce(best.length, 0) AS longest_streak, best.first_game_id, best.last_game_id,
       coalesce(ongoing.length, 0) AS current_streak
FROM (SELECT DISTINCT team, games FROM numbered) t
LEFT JOIN (
    SELECT * FROM streaks QUALIFY row_number() OVER (PARTITION BY team ORDER BY length DESC, ends_at) = 1
) best ON best.team = t.team
LEFT JOIN streaks ongoing ON ongoing.team = t.team AND ongoing.ends_at = t.games
