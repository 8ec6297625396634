WITH scores AS (
    SELECT split_name, h.home_win, unnest(['model', 'spread']) AS scorer, unnest([z, -spread_line]) AS score
    FROM {{scored_history}} h JOIN {{temporal_split}} USING (game_id)
),
ranked AS (
    SELECT *, (rank() OVER rising + count(*) OVER rising) / 2 AS mean_rank,
           sum(home_win) OVER rising / nullif(sum(home_win) OVER everything, 0) AS positive_share,
           sum(1 - home_win) OVER rising / nullif(sum(1 - home_win) OVER everything, 0) AS negative_share
    FROM scores WINDOW everything AS (PARTITION BY split_name, scorer), rising AS (everything ORDER BY score)
)
SELECT split_name, scorer, sum(home_win)::BIGINT AS positives, sum(1 - home_win)::BIGINT AS negatives,
       (sum(mean_rank * home_win) - positives * (positives + 1) / 2) / nullif(positives * negatives, 0) AS auc,
       max(abs(positive_share - negative_share)) AS ks
FROM ranked GROUP BY split_name, scorer
