-- The Elo ratings of the played games in the surrounding table "chosen". Each step carries every team one week on.
WITH RECURSIVE log AS MATERIALIZED (
    SELECT *, dense_rank() OVER (ORDER BY week) AS step FROM {{both_sides}} WHERE week IS NOT NULL
),
ratings (step, season, week, team, games, rating_before, rating_after) AS (
    SELECT DISTINCT 0, season, NULL::INT, team, 0::BIGINT, NULL::DOUBLE, 1500::DOUBLE FROM log
    UNION ALL
    SELECT own.step + 1, own.season, max(log.week), own.team, count(log.week), own.rating_after,
           own.rating_after + 20 * coalesce(
               avg((sign(margin) + 1) / 2 - 1 / (1 + pow(10, (other.rating_after - own.rating_after) / 400))), 0)
    FROM ratings own
    LEFT JOIN log ON log.step = own.step + 1 AND log.season = own.season AND log.team = own.team
    LEFT JOIN ratings other ON other.season = log.season AND other.team = log.opponent
    WHERE own.step < (SELECT max(step) FROM log)
    GROUP BY own.step, own.season, own.team, own.rating_after
)
SELECT * EXCLUDE (step) FROM ratings WHERE games > 0
