SELECT g.game_id, count(m.margin) AS meetings,
       count(*) FILTER (m.margin > 0) AS home_team_wins, count(*) FILTER (m.margin < 0) AS away_team_wins,
       avg(m.margin) AS mean_margin, max(m.game_time) AS last_meeting
FROM {{regular_games}} g
LEFT JOIN {{result_log}} m ON m.team = g.home_team AND m.opponent = g.away_team AND m.game_time < g.game_time
WHERE g.game_time IS NOT NULL
GROUP BY g.game_id
