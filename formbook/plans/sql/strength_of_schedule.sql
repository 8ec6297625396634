WITH seen_by_opponent AS (
    SELECT season, opponent AS team, (margin < 0)::INT AS win,
           (sum(l.win) OVER everyone - sum(l.win) OVER pair) / nullif(count(*) OVER everyone - count(*) OVER pair, 0)
               AS share
    FROM {{result_log}} l
    WINDOW everyone AS (PARTITION BY season, l.team), pair AS (PARTITION BY season, l.team, l.opponent)
)
SELECT season, team, count(*) AS games, avg(win) AS win_pct, count(share) AS rated_games, avg(share) AS opponent_win_pct
FROM seen_by_opponent GROUP BY season, team
