WITH states AS (
    SELECT * FROM {{distinct_updates}} WHERE updated_at <= TIMESTAMP '2025-09-24 12:00:00'
    QUALIFY row_number() OVER (PARTITION BY game_id ORDER BY updated_at DESC, update_id DESC) = 1
),
compared AS (
    SELECT game_id, removed, g.updated_at AS download_updated_at, s.updated_at AS feed_updated_at,
           concat_ws(
               ',',
               if(g.season IS DISTINCT FROM s.season, 'season', NULL),
               if(g.week IS DISTINCT FROM s.week, 'week', NULL),
               if(g.game_type IS DISTINCT FROM s.game_type, 'game_type', NULL),
               if(g.gameday IS DISTINCT FROM s.gameday, 'gameday', NULL),
               if(g.home_team IS DISTINCT FROM s.home_team, 'home_team', NULL),
               if(g.away_team IS DISTINCT FROM s.away_team, 'away_team', NULL),
               if(g.home_score IS DISTINCT FROM s.home_score, 'home_score', NULL),
               if(g.away_score IS DISTINCT FROM s.away_score, 'away_score', NULL)
           ) AS differing
    FROM {{distinct_games}} g FULL JOIN states s USING (game_id)
    WHERE s.updated_at IS NOT NULL OR g.updated_at >= (SELECT min(updated_at) FROM game_updates)
)
SELECT game_id,
       CASE WHEN feed_updated_at IS NULL THEN 'only_download'
            WHEN download_updated_at IS NULL THEN if(removed, 'agree', 'only_feed')
            WHEN removed THEN 'removed_in_feed'
            WHEN differing != '' THEN 'differs'
            ELSE 'agree' END AS status,
       if(status = 'differs', differing, NULL) AS differing_columns,
       download_updated_at,
       feed_updated_at,
       feed_updated_at IS NULL OR coalesce(feed_updated_at < download_updated_at, false) AS feed_behind
FROM compared
