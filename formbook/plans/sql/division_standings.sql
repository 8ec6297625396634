SELECT *, (rank() OVER (
    PARTITION BY season, conference, division ORDER BY win_pct DESC, division_wins DESC, point_diff DESC
))::INT AS place
FROM (
    SELECT season, t.team, t.conference, t.division,
           count(*) FILTER (margin > 0) AS wins, count(*) FILTER (margin < 0) AS losses,
           count(*) FILTER (margin = 0) AS ties, wins / count(*) AS win_pct, sum(margin) AS point_diff,
           count(*) FILTER (margin > 0 AND o.conference = t.conference AND o.division = t.division) AS division_wins
    FROM {{result_log}} l
    JOIN {{known_teams}} t ON t.team = l.team AND t.conference IS NOT NULL AND t.division IS NOT NULL
    LEFT JOIN {{known_teams}} o ON o.team = l.opponent
    GROUP BY season, t.team, t.conference, t.division
)
