WITH chosen AS (SELECT * FROM {{current_states}} WHERE game_type = 'REG')
SELECT season, team, count(*) AS games, sum(win)::BIGINT AS wins, coalesce(sum(points_for), 0) AS points_for,
       coalesce(sum(points_against), 0) AS points_against, avg(win) AS win_pct, avg(margin) AS pdpg
FROM {{both_sides}} GROUP BY season, team
