SELECT game_id, * EXCLUDE (
    game_id, spread_line, home_favorite, home_prev_win_pct, home_prev_pdpg, away_prev_win_pct, away_prev_pdpg
)
FROM {{inference_frame}}
