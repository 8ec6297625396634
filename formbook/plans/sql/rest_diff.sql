SELECT game_id, home_days_rest - away_days_rest AS rest_diff FROM {{join_form}}
