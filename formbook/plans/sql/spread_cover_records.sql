WITH chosen AS {{priced_results}}
SELECT season, team, count(*) FILTER (cover > 0) AS covers, count(*) FILTER (cover = 0) AS pushes,
       count(*) FILTER (cover < 0) AS misses, avg(cover) AS mean_cover_margin
FROM (SELECT *, margin + if(side = 'home', spread_line, -spread_line) AS cover FROM {{both_sides}})
GROUP BY season, team
