SELECT season, team, count(*) AS games, sum(win)::BIGINT AS wins,
       coalesce(sum(points_for), 0) AS points_for, coalesce(sum(points_against), 0) AS points_against
FROM {{regular_log}} GROUP BY season, team
