SELECT week, count(*) AS games, avg(hit) AS accuracy FROM {{scored_history}} GROUP BY week
