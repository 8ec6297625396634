SELECT * EXCLUDE (home_win) FROM {{serving_features}} WHERE season = 2025 AND week = 4
