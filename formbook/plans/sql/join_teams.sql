SELECT game_id,
       home_team, h.conference AS home_conference, h.division AS home_division,
       h.latitude AS home_latitude, h.longitude AS home_longitude,
       away_team, a.conference AS away_conference, a.division AS away_division,
       a.latitude AS away_latitude, a.longitude AS away_longitude
FROM {{regular_games}}
LEFT JOIN {{known_teams}} h ON h.team = home_team
LEFT JOIN {{known_teams}} a ON a.team = away_team
