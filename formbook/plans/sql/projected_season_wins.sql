SELECT team, count(points_for + points_against) AS played, count(*) - played AS remaining, sum(win)::BIGINT AS wins,
       wins + coalesce(sum(if(side = 'home', p_home, 1 - p_home)) FILTER (points_for + points_against IS NULL), 0)
           AS projected_wins
FROM {{regular_log}} JOIN {{scored_games}} USING (game_id, season) WHERE season = 2025 GROUP BY team
