SELECT count(*) AS games, avg(hit) AS accuracy, avg(loss) AS log_loss
FROM (SELECT * FROM {{scored_history}} QUALIFY dense_rank() OVER (ORDER BY season DESC) <= 2)
