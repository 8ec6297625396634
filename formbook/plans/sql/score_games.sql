SELECT season, week, game_id, home_team, away_team, p_home FROM {{scored_games}}
