WITH runs AS (
    SELECT range::INT AS run, TIMESTAMP '2025-09-03 12:00:00' + to_days(7 * (range::INT - 1)) AS run_time
    FROM range(1, 19)
),
picks AS (
    SELECT run_time, report.*
    FROM runs, LATERAL (
        WITH games AS (SELECT * FROM games WHERE updated_at < run_time),
        feed AS (SELECT * FROM {{distinct_updates}} WHERE received_at < run_time),
        frame AS (
            WITH schedule AS {{merged_games}},
            scope AS (SELECT 2025 AS first_season, 2025 AS last_season, false AS across_seasons)
            SELECT * FROM {{feature_rows}} WHERE week = run
        )
        SELECT * FROM {{report}}
    ) report
),
final AS (WITH feed AS {{distinct_updates}} SELECT * FROM {{merged_games}} WHERE home_score + away_score IS NOT NULL),
weeks AS (
    SELECT p.week, run_time, count(*) AS picks, count(f.game_id) AS graded,
           count(*) FILTER (
               pred_winner = f.home_team AND home_score > away_score
               OR pred_winner = f.away_team AND away_score > home_score
           ) AS correct,
           coalesce(sum(win_prob / 100) FILTER (f.game_id IS NOT NULL), 0) AS expected_correct
    FROM picks p LEFT JOIN final f ON f.game_id = p.game_id GROUP BY ALL
)
SELECT *, correct / nullif(graded, 0) AS accuracy,
       sum(correct) OVER (ORDER BY week) / nullif(sum(graded) OVER (ORDER BY week), 0) AS accuracy_to_date
FROM weeks
