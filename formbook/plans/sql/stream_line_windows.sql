SELECT game_id, date_trunc('hour', quoted_at) AS window_start, count(*) AS quotes,
       first(spread ORDER BY quoted_at, quote_id) AS first_spread,
       last(spread ORDER BY quoted_at, quote_id) AS last_spread,
       min(spread) AS min_spread, max(spread) AS max_spread, avg(spread) AS mean_spread
FROM {{usable_quotes}} GROUP BY ALL
