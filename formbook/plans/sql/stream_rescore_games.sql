WITH last_quotes AS (
    SELECT game_id, quote_id, spread FROM {{usable_quotes}}
    QUALIFY row_number() OVER (PARTITION BY game_id ORDER BY quoted_at DESC, quote_id DESC) = 1
),
frame AS (
    SELECT f.* REPLACE (spread AS spread_line, (spread < 0)::DOUBLE AS home_favorite)
    FROM {{serving_features}} f JOIN last_quotes USING (game_id) WHERE season = 2025
)
SELECT game_id, quote_id, spread_line, p_home, pred_winner FROM {{scored}} JOIN last_quotes USING (game_id)
