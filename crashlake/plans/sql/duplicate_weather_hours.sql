SELECT observed_ts, COUNT(*) AS deliveries, COUNT(DISTINCT time_raw) AS spellings,
    COUNT(DISTINCT row(COALESCE(CAST(rain AS VARCHAR), '<null>'), COALESCE(CAST(precipitation AS VARCHAR), '<null>'),
        COALESCE(CAST(is_day AS VARCHAR), '<null>'))) AS value_sets
FROM weather_parsed WHERE observed_ts IS NOT NULL
GROUP BY observed_ts HAVING COUNT(*) > 1
