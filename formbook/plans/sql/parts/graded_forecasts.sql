-- Each forecaster's last forecast before the start of each played regular-season game.
SELECT forecaster, game_id, season, p_home, home_win
FROM {{usable_forecasts}} JOIN {{results}} USING (game_id)
WHERE issued_at < game_time
QUALIFY row_number() OVER (PARTITION BY forecaster, game_id ORDER BY issued_at DESC, forecast_id DESC) = 1
