WITH chosen AS {{regular_games}}
SELECT season, away_team AS team, count(*) AS away_games, count(*) - count(trip_km) AS unknown_trips,
       sum(coalesce(trip_km, 0)) AS total_km, max(coalesce(trip_km, 0)) AS longest_km
FROM {{with_geography}} GROUP BY ALL
