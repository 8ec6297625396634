SELECT * FROM {{typed_teams}}
