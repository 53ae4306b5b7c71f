SELECT request_year AS year, u.observed_time, u.rain, u.precipitation, u.is_day FROM (
    SELECT request_year, UNNEST(hourly.time) AS observed_time, UNNEST(hourly.rain) AS rain,
        UNNEST(hourly.precipitation) AS precipitation, UNNEST(hourly.is_day) AS is_day
    FROM (SELECT *, row_number() OVER (PARTITION BY request_year ORDER BY fetched_at DESC) AS rn FROM weather_payloads)
    WHERE rn = 1
) u
