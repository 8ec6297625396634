-- Each regular-season game once, with its label.
SELECT *, coalesce(home_score > away_score, false)::INT AS home_win FROM {{distinct_games}} WHERE game_type = 'REG'
