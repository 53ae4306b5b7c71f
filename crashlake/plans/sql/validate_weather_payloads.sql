SELECT request_year, fetched_at,
    CAST(len(hourly.time) AS BIGINT) AS hours,
    len(hourly.rain) = len(hourly.time) AND len(hourly.precipitation) = len(hourly.time)
        AND len(hourly.is_day) = len(hourly.time) AS lengths_equal,
    CAST(CASE WHEN (request_year % 4 = 0 AND request_year % 100 <> 0) OR request_year % 400 = 0 THEN 8784 ELSE 8760 END AS BIGINT)
        AS expected_hours,
    CAST(len(list_filter(hourly.rain, lambda x: x IS NULL)) AS BIGINT) AS null_rain,
    CAST(len(list_filter(hourly.precipitation, lambda x: x IS NULL)) AS BIGINT) AS null_precipitation,
    fetched_at = MAX(fetched_at) OVER (PARTITION BY request_year) AS counted
FROM weather_payloads
