SELECT least(greatest(rest_diff, -7), 7)::INT AS rest_band,
       CASE WHEN away_travel_km = 0 THEN 'none' WHEN away_travel_km < 1000 THEN 'short'
            WHEN away_travel_km < 3000 THEN 'medium' ELSE 'long' END AS travel_band,
       count(*) AS games, sum(home_win)::BIGINT AS home_wins, avg(home_win) AS home_win_pct
FROM {{training_frame}} GROUP BY ALL
