SELECT game_id, home_team, spread_line, team_favorite_id,
       coalesce(team_favorite_id = home_team, false)::INT AS favorite_by_name,
       coalesce(spread_line < 0, false)::INT AS favorite_by_sign
FROM games LEFT JOIN {{typed_lines}} USING (game_id)
