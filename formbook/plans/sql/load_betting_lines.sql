SELECT game_id, season,
       CASE WHEN versions = 1 THEN spread END AS spread_line,
       CASE WHEN versions = 1 THEN favorite END AS team_favorite_id,
       source_rows, versions
FROM (
    SELECT game_id, season, min(spread_line) AS spread, min(team_favorite_id) AS favorite,
           count(*) AS source_rows, count(DISTINCT (spread_line, team_favorite_id)) AS versions
    FROM {{scan_lines}} GROUP BY ALL
)
