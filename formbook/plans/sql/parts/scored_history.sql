-- The training frame with the saved model's picks, and whether and how much each one lost.
WITH frame AS {{training_frame}}
SELECT *,
       ((p_home >= 0.5) = (home_win = 1))::INT AS hit,
       -ln(least(greatest(if(home_win = 1, p_home, 1 - p_home), pow(2, -52)), 1 - pow(2, -52))) AS loss
FROM {{scored}}
