WITH chosen AS {{results}} SELECT * FROM {{weekly_elo}}
