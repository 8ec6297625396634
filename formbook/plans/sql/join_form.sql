WITH form AS {{form_log}}
SELECT game_id, h.prior_win_pct AS home_recent_win_pct_3, h.prior_pdpg AS home_recent_pdpg_3,
       a.prior_win_pct AS away_recent_win_pct_3, a.prior_pdpg AS away_recent_pdpg_3,
       h.days_rest AS home_days_rest, a.days_rest AS away_days_rest
FROM form h JOIN form a USING (game_id) WHERE h.side = 'home' AND a.side = 'away'
