SELECT forecaster, season, week, game_id, away_team, home_team, if(p_home >= 0.5, home_team, away_team) AS pred_winner,
       round_even(if(p_home >= 0.5, p_home, 1 - p_home) * 100 * 10, 0) / 10 AS win_prob
FROM {{usable_forecasts}} JOIN {{regular_games}} USING (game_id)
QUALIFY row_number() OVER (PARTITION BY forecaster, game_id ORDER BY issued_at DESC, forecast_id DESC) = 1
