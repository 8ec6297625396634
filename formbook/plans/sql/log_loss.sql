SELECT home_win, count(*) AS games, avg(loss) AS log_loss FROM {{scored_history}} GROUP BY home_win
