SELECT forecast_id, forecaster, game_id, issued_at, p_home, if(p_home >= 0.5, 'home', 'away') AS new_pick,
       lag(forecast_id) OVER in_order AS previous_forecast_id, lag(p_home) OVER in_order AS previous_p_home
FROM {{usable_forecasts}}
WINDOW in_order AS (PARTITION BY forecaster, game_id ORDER BY issued_at, forecast_id)
QUALIFY (p_home >= 0.5) <> (previous_p_home >= 0.5)
