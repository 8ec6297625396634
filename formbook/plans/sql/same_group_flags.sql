WITH chosen AS {{regular_games}} SELECT game_id, divisional_game, conference_game FROM {{with_geography}}
