-- The surrounding table "frame" with the saved model's score, probability and pick.
SELECT *,
       1 / (1 + exp(-z)) AS p_home,
       CASE WHEN p_home >= 0.5 THEN home_team ELSE away_team END AS pred_winner,
       CASE WHEN p_home >= 0.5 THEN p_home ELSE 1 - p_home END AS pick_probability
FROM frame
JOIN (
    SELECT game_id,
           sum(contribution ORDER BY feature) + (SELECT weight FROM saved_model WHERE feature = 'intercept') AS z
    FROM {{contributions}} GROUP BY game_id
) USING (game_id)
