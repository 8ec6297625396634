SELECT game_id, season, week, game_type, gameday, home_team, away_team, home_score, away_score, update_id, updated_at
FROM {{current_states}}
