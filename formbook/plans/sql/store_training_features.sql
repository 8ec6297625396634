SELECT season, count(*) AS games FROM {{training_frame}} GROUP BY season
