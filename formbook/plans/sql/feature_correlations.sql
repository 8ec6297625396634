WITH frame AS {{training_frame}},
cells AS (
    SELECT game_id, feature, amount FROM {{feature_values}} UNION ALL SELECT game_id, 'home_win', home_win FROM frame
)
SELECT a.feature AS column_a, b.feature AS column_b, count(*) AS games,
       if(min(a.amount) < max(a.amount) AND min(b.amount) < max(b.amount), corr(a.amount, b.amount), NULL)
           AS correlation
FROM cells a JOIN cells b USING (game_id) WHERE a.feature < b.feature GROUP BY ALL
