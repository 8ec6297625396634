SELECT game_id, season, home_win, if(dense_rank() OVER (ORDER BY season DESC) <= 2, 'validation', 'train') AS split_name
FROM {{regular_games}} WHERE season BETWEEN 2010 AND 2024
