SELECT season, week, game_id, home_team, away_team, home_win,
       coalesce(spread_line, 0) AS spread_line, home_favorite::DOUBLE AS home_favorite,
       zero AS home_prev_win_pct, zero AS home_prev_pdpg, zero AS away_prev_win_pct, zero AS away_prev_pdpg,
       zero AS home_recent_win_pct_3, zero AS home_recent_pdpg_3,
       zero AS away_recent_win_pct_3, zero AS away_recent_pdpg_3,
       zero AS home_days_rest, zero AS away_days_rest, zero AS rest_diff,
       zero AS divisional_game, zero AS conference_game, zero AS away_travel_km
FROM (SELECT *, 0::DOUBLE AS zero FROM {{regular_games}}) JOIN {{favorite_flag}} USING (game_id)
