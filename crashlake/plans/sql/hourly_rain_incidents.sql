SELECT CAST(hour(e.incident_ts) AS INTEGER) AS hour_of_day,
    CASE WHEN h.rain > 0 THEN 'LLUVIA' WHEN h.rain = 0 THEN 'SECO' ELSE 'SIN DATO' END AS hour_weather,
    COUNT(*) AS incidents
FROM enriched_incidents e LEFT JOIN clean_weather_hours h ON h.observed_ts = date_trunc('hour', e.incident_ts)
GROUP BY ALL
