WITH chosen AS {{results}}
SELECT coalesce(season::VARCHAR, 'all') AS season_label, coalesce(kind, 'all') AS matchup, count(*) AS games,
       sum(home_win)::BIGINT AS home_wins, count(*) FILTER (home_score = away_score) AS ties,
       avg(home_win) AS home_win_pct, avg(home_score - away_score) AS mean_margin
FROM (
    SELECT *, if(divisional_game = 1, 'division', if(conference_game = 1, 'conference', 'other')) AS kind
    FROM {{with_geography}}
)
GROUP BY CUBE (season, kind)
HAVING count(*) > 0
