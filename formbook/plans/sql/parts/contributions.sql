-- Each feature's term in the saved model's score, for the surrounding table "frame".
SELECT game_id, feature, weight * (amount - feature_mean) / feature_scale AS contribution
FROM {{feature_values}} JOIN saved_model USING (feature)
