WITH strays AS (
    SELECT source_table, game_id AS source_game_id, count(*) AS source_rows
    FROM (
        SELECT 'betting_lines' AS source_table, game_id FROM betting_lines
        UNION ALL SELECT 'line_quotes', game_id FROM line_quotes
        UNION ALL SELECT 'forecasts', game_id FROM forecasts
    )
    WHERE game_id NOT IN (SELECT game_id FROM games)
    GROUP BY ALL
),
spellings AS (
    SELECT game_id, 'respelled' AS way, game_id AS spelling FROM games
    UNION
    SELECT game_id, 'swapped', left(game_id, -length(away_team || '_' || home_team)) || home_team || '_' || away_team
    FROM games WHERE ends_with(game_id, away_team || '_' || home_team)
),
candidates AS (
    SELECT * FROM strays LEFT JOIN spellings
    ON translate(regexp_replace(source_game_id, '^ +| +$', '', 'g'), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ')
     = translate(regexp_replace(spelling, '^ +| +$', '', 'g'), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ')
    QUALIFY rank() OVER (PARTITION BY source_table, source_game_id ORDER BY way = 'swapped') = 1
)
SELECT source_table, source_game_id, source_rows,
       CASE count(game_id) WHEN 0 THEN 'unmatched' WHEN 1 THEN min(way) ELSE 'ambiguous' END AS status,
       if(count(game_id) = 1, min(game_id), NULL) AS game_id
FROM candidates GROUP BY source_table, source_game_id, source_rows
