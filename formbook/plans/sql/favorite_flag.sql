SELECT game_id, spread_line, coalesce(team_favorite_id = home_team, false)::INT AS home_favorite
FROM {{regular_games}} LEFT JOIN {{agreed_lines}} USING (game_id, season)
