-- The features of every regular-season game, with its own season as the history.
WITH schedule AS {{distinct_games}},
scope AS (SELECT min(season) AS first_season, max(season) AS last_season, false AS across_seasons FROM games)
SELECT * FROM {{feature_rows}}
