-- Each played regular-season game once.
SELECT * FROM {{regular_games}} WHERE home_score IS NOT NULL AND away_score IS NOT NULL
