WITH frame AS {{training_frame}},
scaled AS (
    SELECT game_id, split_name, feature, (amount - feature_mean) / feature_scale AS z
    FROM {{feature_values}} JOIN {{standardize}} USING (feature) JOIN {{temporal_split}} USING (game_id)
)
PIVOT scaled ON feature IN (
    'spread_line', 'home_favorite', 'home_prev_win_pct', 'home_prev_pdpg', 'away_prev_win_pct', 'away_prev_pdpg',
    'home_recent_win_pct_3', 'home_recent_pdpg_3', 'away_recent_win_pct_3', 'away_recent_pdpg_3',
    'home_days_rest', 'away_days_rest', 'rest_diff', 'divisional_game', 'conference_game', 'away_travel_km'
) USING max(z) GROUP BY game_id, split_name
