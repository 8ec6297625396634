WITH chosen AS {{regular_games}} SELECT game_id, coalesce(trip_km, 0) AS away_travel_km FROM {{with_geography}}
