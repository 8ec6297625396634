SELECT * REPLACE (
    if(isfinite(spread_open), spread_open, NULL) AS spread_open,
    if(isfinite(spread_close), spread_close, NULL) AS spread_close,
    if(isfinite(total_line), total_line, NULL) AS total_line
)
FROM betting_lines
