-- Each quote that offers a spread, once.
SELECT DISTINCT * FROM line_quotes WHERE isfinite(spread)
