SELECT season + 1 AS season, team, avg(win) AS prev_win_pct, avg(margin) AS prev_pdpg FROM {{regular_log}} GROUP BY ALL
