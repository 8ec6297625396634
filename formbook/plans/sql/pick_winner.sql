SELECT season, week, game_id, home_team, away_team, pred_winner, pick_probability FROM {{scored_games}}
