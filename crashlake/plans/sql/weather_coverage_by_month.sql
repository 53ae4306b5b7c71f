SELECT CAST(year(observed_ts) AS INTEGER) AS year, CAST(month(observed_ts) AS INTEGER) AS month,
    COUNT(*) AS hours, COUNT(DISTINCT observed_date) AS days,
    COUNT(*) FILTER (WHERE rain IS NULL) AS rain_null_hours
FROM clean_weather_hours GROUP BY ALL
