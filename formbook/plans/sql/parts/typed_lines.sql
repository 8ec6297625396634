-- Every betting line under the fixed names.
SELECT game_id, season, if(isfinite(spread_close), spread_close, NULL) AS spread_line, team_favorite_id
FROM betting_lines
