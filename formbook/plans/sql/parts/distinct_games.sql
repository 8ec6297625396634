-- Each game once.
SELECT DISTINCT * FROM {{typed_games}}
