SELECT season, count(*) AS games, avg(hit) AS accuracy, avg(loss) AS log_loss FROM {{scored_history}} GROUP BY season
