WITH marked AS (
    SELECT *, quoted_at > lag(quoted_at) OVER in_order + INTERVAL 30 MINUTE AS after_pause
    FROM {{usable_quotes}} WINDOW in_order AS (PARTITION BY game_id ORDER BY quoted_at, quote_id)
)
SELECT game_id, min(quoted_at) AS burst_start, max(quoted_at) AS burst_end, count(*) AS quotes,
       count(DISTINCT book) AS books, max(spread) - min(spread) AS spread_range,
       last(spread ORDER BY quoted_at, quote_id) - first(spread ORDER BY quoted_at, quote_id) AS net_move
FROM (
    SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY game_id ORDER BY quoted_at, quote_id) AS burst
    FROM marked
)
GROUP BY game_id, burst
HAVING quotes >= 3 AND spread_range >= 1
