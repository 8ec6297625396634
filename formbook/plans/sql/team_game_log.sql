WITH chosen AS {{distinct_games}}
SELECT game_id, side, season, week, game_time, team, opponent, points_for, points_against, win, margin
FROM {{both_sides}}
