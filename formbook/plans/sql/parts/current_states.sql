-- Each game's latest update, unless that withdraws the game.
SELECT * FROM {{distinct_updates}}
QUALIFY row_number() OVER (PARTITION BY game_id ORDER BY updated_at DESC, update_id DESC) = 1 AND NOT removed
