-- The teams whose rows agree.
SELECT * FROM {{load_team_info}} QUALIFY count(*) OVER (PARTITION BY team) = 1
