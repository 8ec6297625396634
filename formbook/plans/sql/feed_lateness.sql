SELECT feed, date_trunc('month', received_at)::DATE AS month,
       count(DISTINCT id) AS messages, count(*) - count(DISTINCT id) AS repeats,
       count(DISTINCT id) FILTER (received_at > sent_at + INTERVAL 1 HOUR) AS over_one_hour,
       count(DISTINCT id) FILTER (received_at > sent_at + INTERVAL 1 DAY) AS over_one_day,
       count(DISTINCT id) FILTER (received_at > sent_at + INTERVAL 7 DAY) AS over_one_week
FROM (
    SELECT 'game_updates' AS feed, update_id AS id, updated_at AS sent_at, received_at FROM game_updates
    UNION ALL SELECT 'line_quotes', quote_id, quoted_at, received_at FROM line_quotes
    UNION ALL SELECT 'forecasts', forecast_id, issued_at, received_at FROM forecasts
)
GROUP BY ALL
