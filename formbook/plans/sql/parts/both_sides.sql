-- The games of the surrounding table "chosen", as each of the two teams sees them.
SELECT *,
       coalesce(points_for > points_against, false)::INT AS win,
       coalesce(points_for, 0) - coalesce(points_against, 0) AS margin
FROM (
    SELECT *, 'home' AS side, home_team AS team, away_team AS opponent,
           home_score AS points_for, away_score AS points_against
    FROM chosen
    UNION ALL
    SELECT *, 'away', away_team, home_team, away_score, home_score FROM chosen
)
