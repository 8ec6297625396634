WITH g AS {{distinct_games}},
line_keys AS (SELECT DISTINCT game_id, season FROM betting_lines)
SELECT 'repeated_games' AS check_name, count(*) - count(DISTINCT game_id) AS violations FROM games
UNION ALL SELECT 'odd_type', count(*) FROM g WHERE game_type IS NULL OR game_type NOT IN ('PRE', 'REG', 'POST')
UNION ALL SELECT 'no_week', count(*) FROM g WHERE week IS NULL
UNION ALL SELECT 'no_time', count(*) FROM g WHERE game_time IS NULL
UNION ALL SELECT 'one_score', count(*) FROM g WHERE (home_score IS NULL) <> (away_score IS NULL)
UNION ALL SELECT 'unknown_team', count(*) FROM g
    WHERE home_team NOT IN (SELECT team_abbr FROM teams) OR away_team NOT IN (SELECT team_abbr FROM teams)
UNION ALL SELECT 'no_line', count(*) FROM g ANTI JOIN line_keys USING (game_id, season)
UNION ALL SELECT 'orphan_lines', count(*) FROM line_keys ANTI JOIN g USING (game_id, season)
UNION ALL SELECT 'conflicting_lines', count(*) FROM line_keys ANTI JOIN {{agreed_lines}} USING (game_id, season)
UNION ALL SELECT 'conflicting_teams', count(DISTINCT team) FROM {{typed_teams}} ANTI JOIN {{known_teams}} USING (team)
