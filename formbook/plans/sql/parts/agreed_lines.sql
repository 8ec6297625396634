-- The lines of the games whose rows agree.
SELECT * FROM (SELECT DISTINCT * FROM {{typed_lines}}) QUALIFY count(*) OVER (PARTITION BY game_id, season) = 1
