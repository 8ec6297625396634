WITH feed AS (SELECT * FROM {{distinct_updates}} WHERE received_at < TIMESTAMP '2025-11-05 12:00:00'),
frame AS (
    WITH schedule AS {{merged_games}},
    scope AS (SELECT 2025 AS first_season, 2025 AS last_season, false AS across_seasons)
    SELECT * FROM {{feature_rows}} WHERE week = 10
)
SELECT *, coalesce(previous_winner <> pred_winner, false) AS pick_changed
FROM {{report}}
LEFT JOIN (
    SELECT game_id, pred_winner AS previous_winner FROM {{prediction_report}} WHERE season = 2025 AND week = 10
) USING (game_id)
