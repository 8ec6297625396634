WITH priors AS {{prior_season_stats}}
SELECT game_id, h.prev_win_pct AS home_prev_win_pct, h.prev_pdpg AS home_prev_pdpg,
       a.prev_win_pct AS away_prev_win_pct, a.prev_pdpg AS away_prev_pdpg
FROM {{regular_games}} g
LEFT JOIN priors h ON h.season = g.season AND h.team = home_team
LEFT JOIN priors a ON a.season = g.season AND a.team = away_team
