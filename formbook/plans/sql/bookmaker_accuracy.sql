SELECT book, season, count(*) AS games, avg(((spread < 0) = (home_win = 1))::INT) AS sign_accuracy,
       avg(home_score - away_score + spread) AS mean_error, avg(abs(home_score - away_score + spread)) AS spread_mae
FROM (
    SELECT * FROM {{usable_quotes}} JOIN {{results}} USING (game_id) WHERE quoted_at < game_time
    QUALIFY row_number() OVER (PARTITION BY game_id, book ORDER BY quoted_at DESC, quote_id DESC) = 1
)
GROUP BY book, season
