SELECT game_id, home_score, away_score, home_win FROM {{regular_games}}
