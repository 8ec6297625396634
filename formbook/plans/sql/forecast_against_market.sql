SELECT forecast_id, f.game_id, forecaster, p_home, quote_id, spread, (p_home >= 0.5) <> (spread < 0) AS against_market
FROM {{usable_forecasts}} f
ASOF LEFT JOIN (
    SELECT * FROM {{usable_quotes}} QUALIFY quote_id = max(quote_id) OVER (PARTITION BY game_id, quoted_at)
) q ON q.game_id = f.game_id AND f.issued_at >= q.quoted_at
