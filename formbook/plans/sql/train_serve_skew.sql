SELECT feature, count(*) AS games, count(*) FILTER (gap > 1e-9) AS differing_games,
       coalesce(avg(gap) FILTER (gap > 1e-9), 0) AS mean_abs_diff,
       coalesce(max(gap) FILTER (gap > 1e-9), 0) AS max_abs_diff
FROM (
    SELECT feature, abs(t.amount - s.amount) AS gap
    FROM (WITH frame AS {{training_frame}} FROM {{feature_values}}) t
    JOIN (WITH frame AS {{serving_features}} FROM {{feature_values}}) s USING (game_id, feature)
)
GROUP BY feature
