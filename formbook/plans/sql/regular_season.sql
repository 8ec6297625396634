SELECT season, week, game_id, home_team, away_team, game_time, home_score, away_score FROM {{regular_games}}
