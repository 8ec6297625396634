WITH frame AS {{serving_features}}
SELECT * FROM {{report}} ORDER BY season, week NULLS LAST, game_id
