SELECT severity, incidents,
    CASE WHEN rain_n > 0 THEN CAST((2 * rain_hundredths + rain_n) // (2 * rain_n) AS DOUBLE) / 100 END AS mean_rain_mm,
    CASE WHEN hours_n > 0 THEN CAST((2 * hours_hundredths + hours_n) // (2 * hours_n) AS DOUBLE) / 100 END AS mean_rainy_hours
FROM (
    SELECT severity, COUNT(*) AS incidents,
        SUM(CAST(CAST(rain_mm AS DECIMAL(12, 2)) * 100 AS BIGINT)) AS rain_hundredths, COUNT(rain_mm) AS rain_n,
        SUM(rainy_hours * 100) AS hours_hundredths, COUNT(rainy_hours) AS hours_n
    FROM enriched_incidents GROUP BY severity
)
ORDER BY mean_rain_mm DESC NULLS LAST, severity ASC NULLS LAST
