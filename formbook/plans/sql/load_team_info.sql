SELECT DISTINCT * FROM {{typed_teams}}
