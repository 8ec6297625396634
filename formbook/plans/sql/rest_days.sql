SELECT game_id, side, team, previous_game_id, days_rest FROM {{form_log}}
