SELECT game_id, side, team,
       count(points_for - points_against) OVER earlier AS games_before,
       coalesce(sum(win) OVER earlier, 0)::BIGINT AS wins_before,
       coalesce(wins_before / nullif(games_before, 0), 0) AS win_pct,
       coalesce(avg(points_for - points_against) OVER earlier, 0) AS pdpg
FROM {{regular_log}}
WHERE game_time IS NOT NULL
WINDOW earlier AS (PARTITION BY team, season ORDER BY game_time GROUPS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
