WITH feed AS {{distinct_updates}},
scope AS (SELECT 2010 AS first_season, 2025 AS last_season, true AS across_seasons),
b AS (WITH schedule AS {{distinct_games}} SELECT * FROM {{feature_rows}}),
a AS (WITH schedule AS {{merged_games}} SELECT * FROM {{feature_rows}}),
moved AS (
    SELECT game_id, count(*) FILTER (abs(x.amount - y.amount) > 1e-9)::INT AS changed_features
    FROM (WITH frame AS (FROM b) FROM {{feature_values}}) x
    JOIN (WITH frame AS (FROM a) FROM {{feature_values}}) y USING (game_id, feature)
    GROUP BY game_id
)
SELECT game_id, coalesce(a.season, b.season) AS season,
       CASE WHEN b.season IS NULL THEN 'added' WHEN a.season IS NULL THEN 'dropped' ELSE 'changed' END AS change_type,
       changed_features, coalesce(a.home_win, b.home_win) AS home_win
FROM b FULL JOIN a USING (game_id) LEFT JOIN moved USING (game_id)
WHERE changed_features > 0
   OR (a.season, a.week, a.home_team, a.away_team, a.home_win)
      IS DISTINCT FROM (b.season, b.week, b.home_team, b.away_team, b.home_win)
