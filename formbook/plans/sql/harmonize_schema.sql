WITH numbers AS (
    SELECT DISTINCT text, try_cast(text AS DOUBLE) AS number
    FROM (SELECT unnest([lat, lon]) AS text FROM team_directory)
    WHERE regexp_full_match(text, '\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*') AND isfinite(number)
)
SELECT abbr AS team, conf AS conference, NULL::VARCHAR AS division, a.number AS latitude, o.number AS longitude
FROM team_directory LEFT JOIN numbers a ON a.text = lat LEFT JOIN numbers o ON o.text = lon
