WITH frame AS (SELECT * FROM {{training_frame}} QUALIFY dense_rank() OVER (ORDER BY season DESC) > 2)
SELECT feature, avg(amount) AS feature_mean, if(min(amount) = max(amount), 1, stddev_pop(amount)) AS feature_scale
FROM {{feature_values}} GROUP BY feature
