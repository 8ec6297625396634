SELECT game_id, count(*) AS books, median(spread) AS consensus_spread, min(spread) AS min_spread,
       max(spread) AS max_spread, max(quoted_at) AS last_quoted_at, (consensus_spread < 0)::INT AS home_favorite
FROM (
    SELECT * FROM {{usable_quotes}} JOIN {{distinct_games}} USING (game_id) WHERE quoted_at < game_time
    QUALIFY row_number() OVER (PARTITION BY game_id, book ORDER BY quoted_at DESC, quote_id DESC) = 1
)
GROUP BY game_id
