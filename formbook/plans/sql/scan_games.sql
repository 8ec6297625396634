SELECT game_id, season, week, game_type, game_time, home_team, away_team, home_score, away_score
FROM {{typed_games}} WHERE season BETWEEN 2010 AND 2024
