SELECT district_id, district_name, COUNT(*) AS incidents,
    COUNT(*) FILTER (WHERE rain_mm > 0) AS rainy_day_incidents,
    (COUNT(*) FILTER (WHERE rain_mm > 0)) / COUNT(*) AS rainy_share
FROM enriched_incidents GROUP BY ALL
