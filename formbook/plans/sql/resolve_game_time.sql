SELECT game_id, season, game_time FROM {{distinct_games}}
