WITH feed AS {{distinct_updates}},
kickoffs AS (
    WITH chosen AS (SELECT * FROM {{current_states}} WHERE game_type = 'REG' AND game_time IS NOT NULL)
    SELECT * FROM {{both_sides}}
),
reports AS (
    WITH chosen AS (
        SELECT *, min(received_at) OVER (
            PARTITION BY game_id ORDER BY updated_at, update_id ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING
        ) AS outdated_at
        FROM feed
    )
    SELECT * FROM {{both_sides}} WHERE NOT removed AND game_type = 'REG' AND home_score + away_score IS NOT NULL
)
SELECT k.game_id, k.side, k.team, count(r.win) AS known_games, coalesce(sum(r.win), 0)::BIGINT AS known_wins,
       coalesce(sum(r.margin), 0) AS known_point_diff
FROM kickoffs k
LEFT JOIN reports r
  ON r.team = k.team AND r.season = k.season AND r.game_id <> k.game_id
 AND r.received_at < k.game_time AND coalesce(r.outdated_at, 'infinity') >= k.game_time
GROUP BY ALL
