SELECT game_id, side, team, prior_games, prior_wins, prior_win_pct FROM {{form_log}}
