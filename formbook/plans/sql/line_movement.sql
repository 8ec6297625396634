SELECT game_id, book, count(*) AS quotes,
       first(spread ORDER BY quoted_at, quote_id) AS first_spread,
       last(spread ORDER BY quoted_at, quote_id) AS last_spread,
       count(*) FILTER (spread <> previous) AS moves,
       coalesce(sum(abs(spread - previous)), 0) AS total_movement,
       count(*) FILTER ((spread < 0) <> (previous < 0)) AS favorite_flips
FROM (
    SELECT *, lag(spread) OVER (PARTITION BY game_id, book ORDER BY quoted_at, quote_id) AS previous
    FROM {{usable_quotes}}
)
GROUP BY game_id, book
