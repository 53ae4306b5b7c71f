SELECT rain_band, COUNT(*) AS days, CAST(COALESCE(SUM(n), 0) AS BIGINT) AS incidents,
    COALESCE(SUM(n), 0) / COUNT(*) AS incidents_per_day
FROM (
    SELECT d.weather_date, COALESCE(d.rain_band, 'SIN DATO CLIMA') AS rain_band, i.n
    FROM banded_days d
    LEFT JOIN (SELECT incident_date, COUNT(*) AS n FROM enriched_incidents GROUP BY incident_date) i
        ON i.incident_date = d.weather_date
)
GROUP BY rain_band
