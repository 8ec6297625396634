WITH schedule AS (SELECT * REPLACE ('REG' AS game_type) FROM {{distinct_games}}),
scope AS (SELECT min(season) AS first_season, max(season) AS last_season, true AS across_seasons FROM games)
SELECT game_id, home_recent_win_pct_3, home_recent_pdpg_3, away_recent_win_pct_3, away_recent_pdpg_3,
       home_days_rest, away_days_rest, rest_diff, divisional_game, conference_game, away_travel_km
FROM {{feature_rows}}
