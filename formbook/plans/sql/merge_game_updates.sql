WITH feed AS {{distinct_updates}} SELECT * EXCLUDE (game_time) FROM {{merged_games}}
