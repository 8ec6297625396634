-- The played regular-season games that have an agreed spread.
SELECT * FROM {{results}} JOIN {{agreed_lines}} USING (game_id, season) WHERE spread_line IS NOT NULL
