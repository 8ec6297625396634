SELECT game_id, side, team,
       (count(*) OVER recent)::INT AS prior_games,
       coalesce(sum(win) OVER recent, 0)::INT AS prior_wins,
       coalesce(avg(win) OVER recent, 0) AS prior_win_pct,
       coalesce(avg(margin) OVER recent, 0) AS prior_pdpg
FROM {{regular_log}}
WINDOW recent AS (
    PARTITION BY team, season ORDER BY game_time NULLS LAST, side DESC, game_id
    ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING
)
