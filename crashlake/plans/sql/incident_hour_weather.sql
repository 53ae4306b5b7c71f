SELECT e.report_id, e.incident_ts, date_trunc('hour', e.incident_ts) AS hour_ts,
    h.rain AS hour_rain_mm, h.precipitation AS hour_precipitation_mm, h.is_day AS hour_is_day
FROM enriched_incidents e LEFT JOIN clean_weather_hours h ON h.observed_ts = date_trunc('hour', e.incident_ts)
