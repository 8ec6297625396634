-- A first run, which plays every week.
WITH feed AS {{distinct_updates}},
chosen AS (FROM {{merged_games}} WHERE game_type = 'REG' AND home_score IS NOT NULL AND away_score IS NOT NULL)
SELECT *, true AS replayed FROM {{weekly_elo}}
