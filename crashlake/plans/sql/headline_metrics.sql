SELECT COUNT(*) AS total_rows,
    COUNT(*) FILTER (WHERE rain_mm IS NULL) AS rows_without_weather,
    COUNT(*) FILTER (WHERE district_name IS NULL) AS rows_without_district
FROM enriched_incidents
