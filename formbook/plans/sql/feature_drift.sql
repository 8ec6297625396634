WITH frame AS {{training_frame}},
binned AS (
    SELECT if(dense_rank() OVER (ORDER BY season DESC) <= 2, season, NULL) AS season, feature, amount,
           least(greatest(floor(2 * (amount - feature_mean) / feature_scale), -5), 4) AS own_bin
    FROM {{feature_values}} JOIN {{standardize}} USING (feature)
),
shares AS (
    SELECT season, feature, bin, avg(amount) AS mean, (count(*) FILTER (bin = own_bin) + 0.5) / (count(*) + 5) AS share
    FROM (SELECT *, unnest(range(-5, 5)) AS bin FROM binned) GROUP BY ALL
)
SELECT s.season, feature, max(t.mean) AS train_mean, max(s.mean) AS season_mean,
       sum((s.share - t.share) * ln(s.share / t.share)) AS psi
FROM shares s JOIN shares t USING (feature, bin)
WHERE s.season IS NOT NULL AND t.season IS NULL
GROUP BY ALL
