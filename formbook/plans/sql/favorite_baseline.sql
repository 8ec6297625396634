SELECT season, count(*) AS games, avg(home_win) AS home_accuracy,
       avg((coalesce(team_favorite_id = home_team, false) = (home_win = 1))::INT) AS named_accuracy,
       avg(((spread_line < 0) = (home_win = 1))::INT) AS sign_accuracy,
       avg(abs(home_score - away_score + spread_line)) AS spread_mae
FROM {{priced_results}} GROUP BY season
