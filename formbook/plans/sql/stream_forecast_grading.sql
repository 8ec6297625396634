SELECT forecast_id, update_id, game_id, forecaster, p_home, (home_score > away_score)::INT AS home_win,
       (p_home >= 0.5) = (home_score > away_score) AS correct
FROM {{usable_forecasts}} JOIN {{distinct_updates}} USING (game_id)
WHERE NOT removed AND home_score + away_score IS NOT NULL
  AND updated_at > issued_at AND updated_at <= issued_at + INTERVAL 336 HOUR
