WITH schedule AS {{distinct_games}},
scope AS (SELECT 2010 AS first_season, 2024 AS last_season, true AS across_seasons)
SELECT * FROM {{feature_rows}}
