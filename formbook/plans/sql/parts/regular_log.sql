-- Both sides of each regular-season game.
WITH chosen AS {{regular_games}} SELECT * FROM {{both_sides}}
