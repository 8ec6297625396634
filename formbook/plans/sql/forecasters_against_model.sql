SELECT forecaster, count(*) AS games, avg(own) AS log_loss, avg(model) AS model_log_loss,
       avg(model - own) AS gain, stddev_samp(model - own) / sqrt(count(*)) AS gain_error
FROM (
    SELECT forecaster,
           -ln(least(greatest(if(f.home_win = 1, f.p_home, 1 - f.p_home), pow(2, -52)), 1 - pow(2, -52))) AS own,
           -ln(least(greatest(if(f.home_win = 1, m.p_home, 1 - m.p_home), pow(2, -52)), 1 - pow(2, -52))) AS model
    FROM {{graded_forecasts}} f JOIN {{scored_games}} m USING (game_id)
)
GROUP BY forecaster
