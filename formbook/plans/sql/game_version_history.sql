WITH starts AS (
    SELECT * FROM (SELECT *, (game_type, gameday, home_score, away_score, removed) AS state FROM {{distinct_updates}})
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY game_id ORDER BY updated_at, update_id)
)
SELECT game_id, (row_number() OVER in_order)::INT AS version_no, game_type, gameday, home_score, away_score, removed,
       updated_at AS valid_from, lead(updated_at) OVER in_order AS valid_to
FROM starts WINDOW in_order AS (PARTITION BY game_id ORDER BY updated_at, update_id)
