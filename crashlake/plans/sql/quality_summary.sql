SELECT COUNT(*) AS total_rows,
    COUNT(*) FILTER (WHERE incident_date IS NULL) AS null_dates,
    COUNT(*) FILTER (WHERE incident_year IS NULL) AS null_years,
    COUNT(*) FILTER (WHERE incident_month IS NULL) AS null_months,
    COUNT(*) FILTER (WHERE district_name IS NULL) AS unmatched_districts,
    COUNT(*) FILTER (WHERE type_category IS NULL) AS unmatched_types,
    COUNT(*) FILTER (WHERE severity_rank IS NULL) AS unmatched_severities,
    COUNT(*) FILTER (WHERE rain_mm IS NULL) AS missing_weather,
    COUNT(*) FILTER (WHERE rainy_hours > 24) AS invalid_rainy_hours
FROM enriched_incidents
