-- Both sides of each played regular-season game.
WITH chosen AS {{results}} SELECT * FROM {{both_sides}}
