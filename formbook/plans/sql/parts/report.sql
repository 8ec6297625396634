-- The saved model's report for the surrounding table "frame".
SELECT season, week, game_id, away_team, home_team, pred_winner,
       round_even(pick_probability * 100 * 10, 0) / 10 AS win_prob
FROM {{scored}}
