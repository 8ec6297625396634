SELECT * FROM {{prediction_report}} WHERE season = 2025 AND week = 1
