SELECT game_id, season, week,
       if(undated, (make_date(season, 1, 1) + 7 * coalesce(week, 0))::TIMESTAMP, game_time) AS game_time,
       CASE WHEN undated THEN 'calendar' WHEN g.game_time IS NULL THEN 'none' ELSE 'gameday' END AS time_source
FROM (SELECT *, count(game_time) OVER (PARTITION BY season) = 0 AS undated FROM {{distinct_games}}) g
