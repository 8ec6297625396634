-- The features of the surrounding table "schedule", for the seasons and kind of history in "scope".
WITH regular AS (SELECT * FROM schedule WHERE game_type = 'REG'),
priors AS (
    WITH chosen AS (SELECT * FROM regular)
    SELECT season + 1 AS season, team, avg(win) AS win_pct, avg(margin) AS pdpg FROM {{both_sides}} GROUP BY ALL
),
history AS (
    SELECT * REPLACE (
        CASE WHEN count(game_time) OVER (PARTITION BY era) > 0 THEN game_time
             ELSE (make_date(season, 1, 1) + 7 * coalesce(week, 0))::TIMESTAMP END AS game_time)
    FROM (
        SELECT regular.*, CASE WHEN across_seasons THEN 0 ELSE season END AS era
        FROM regular JOIN scope ON season BETWEEN first_season AND last_season
    )
),
form AS (
    WITH chosen AS (SELECT * FROM history)
    SELECT game_id, side,
           coalesce(avg(win) OVER recent, 0) AS win_pct,
           coalesce(avg(margin) OVER recent, 0) AS pdpg,
           coalesce(date_sub('day', lag(game_time) OVER in_order, game_time), 14)::DOUBLE AS days_rest
    FROM {{both_sides}}
    WINDOW in_order AS (PARTITION BY era, team ORDER BY game_time NULLS LAST, side DESC, game_id),
           recent AS (in_order ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING)
),
located AS (WITH chosen AS (SELECT * FROM history) SELECT * FROM {{with_geography}})
SELECT g.season, g.week, g.game_id, home_team, away_team,
       coalesce(home_score > away_score, false)::INT AS home_win,
       coalesce(l.spread_line, 0) AS spread_line,
       coalesce(l.team_favorite_id = home_team, false)::DOUBLE AS home_favorite,
       coalesce(hp.win_pct, 0) AS home_prev_win_pct, coalesce(hp.pdpg, 0) AS home_prev_pdpg,
       coalesce(ap.win_pct, 0) AS away_prev_win_pct, coalesce(ap.pdpg, 0) AS away_prev_pdpg,
       hf.win_pct AS home_recent_win_pct_3, hf.pdpg AS home_recent_pdpg_3,
       af.win_pct AS away_recent_win_pct_3, af.pdpg AS away_recent_pdpg_3,
       hf.days_rest AS home_days_rest, af.days_rest AS away_days_rest, hf.days_rest - af.days_rest AS rest_diff,
       divisional_game::DOUBLE AS divisional_game, conference_game::DOUBLE AS conference_game,
       coalesce(trip_km, 0) AS away_travel_km
FROM located g
JOIN form hf ON hf.game_id = g.game_id AND hf.side = 'home'
JOIN form af ON af.game_id = g.game_id AND af.side = 'away'
LEFT JOIN priors hp ON hp.season = g.season AND hp.team = home_team
LEFT JOIN priors ap ON ap.season = g.season AND ap.team = away_team
LEFT JOIN {{agreed_lines}} l ON l.game_id = g.game_id AND l.season = g.season
