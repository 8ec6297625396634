SELECT *, count(*) AS source_rows FROM {{typed_teams}} GROUP BY ALL
