-- Each update once, with a readable time or null, and with null for NaN.
SELECT DISTINCT * REPLACE (
           if(isfinite(home_score), home_score, NULL) AS home_score,
           if(isfinite(away_score), away_score, NULL) AS away_score
       ),
       {{game_time}} AS game_time
FROM game_updates
