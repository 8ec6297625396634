SELECT forecaster, least(floor(10 * p_home), 9)::INT AS bin_no, count(*) AS games, avg(p_home) AS mean_p_home,
       avg(home_win) AS home_win_pct
FROM {{graded_forecasts}} GROUP BY ALL
