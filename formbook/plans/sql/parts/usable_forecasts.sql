-- Each forecast that states a probability, once.
SELECT DISTINCT * FROM forecasts WHERE p_home BETWEEN 0 AND 1 AND isfinite(p_home)
