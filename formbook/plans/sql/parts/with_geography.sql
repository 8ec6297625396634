-- The games of the surrounding table "chosen" with rivalry flags and the trip, which is null if unknown.
SELECT * EXCLUDE (haversine), 2 * 6371 * asin(sqrt(CASE WHEN haversine > 1 THEN 1 ELSE haversine END)) AS trip_km
FROM (
    SELECT chosen.*,
           coalesce(h.division = a.division, false)::INT AS divisional_game,
           coalesce(h.conference = a.conference, false)::INT AS conference_game,
           pow(sin((radians(h.latitude) - radians(a.latitude)) / 2), 2)
               + cos(radians(h.latitude)) * cos(radians(a.latitude))
               * pow(sin((radians(h.longitude) - radians(a.longitude)) / 2), 2) AS haversine
    FROM chosen
    LEFT JOIN {{known_teams}} h ON h.team = home_team
    LEFT JOIN {{known_teams}} a ON a.team = away_team
)
