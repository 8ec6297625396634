-- The schedule after the updates in the surrounding table "feed".
WITH applied AS (
    SELECT u.*, CASE WHEN g.game_id IS NULL THEN 'inserted' ELSE 'updated' END AS origin
    FROM (
        SELECT * FROM feed
        QUALIFY row_number() OVER (PARTITION BY game_id ORDER BY updated_at DESC, update_id DESC) = 1
    ) u
    LEFT JOIN {{distinct_games}} g ON g.game_id = u.game_id
    WHERE g.game_id IS NULL OR u.updated_at > g.updated_at
)
SELECT game_id, season, week, game_type, gameday, home_team, away_team, home_score, away_score,
       updated_at, origin, game_time
FROM (
    SELECT * FROM applied WHERE NOT removed
    UNION ALL BY NAME
    SELECT *, 'kept' AS origin FROM {{distinct_games}} WHERE game_id NOT IN (SELECT game_id FROM applied)
)
