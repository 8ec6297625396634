-- One row per game and feature of the surrounding table "frame".
UNPIVOT frame ON COLUMNS(* EXCLUDE (season, week, game_id, home_team, away_team, home_win))
INTO NAME feature VALUE amount
