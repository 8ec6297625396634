SELECT forecaster, season, count(*) AS games, avg(((p_home >= 0.5) = (home_win = 1))::INT) AS accuracy,
       avg(-ln(least(greatest(if(home_win = 1, p_home, 1 - p_home), pow(2, -52)), 1 - pow(2, -52)))) AS log_loss,
       avg(pow(p_home - home_win, 2)) AS brier
FROM {{graded_forecasts}} GROUP BY forecaster, season
