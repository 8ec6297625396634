-- Every row of the main team source under the fixed names.
SELECT team_abbr AS team, team_conf AS conference, team_division AS division,
       if(isfinite(team_lat), team_lat, NULL) AS latitude, if(isfinite(team_lng), team_lng, NULL) AS longitude
FROM teams
