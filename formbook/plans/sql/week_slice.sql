SELECT season, week, game_id, home_team, away_team, coalesce(week = 1, false) AS is_target
FROM {{regular_games}} WHERE season = 2025
