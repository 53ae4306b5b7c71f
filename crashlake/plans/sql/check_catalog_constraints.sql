SELECT 'district_catalog' AS table_name,
    (SELECT COUNT(*) FROM (SELECT load_date, district_id FROM district_catalog WHERE district_id IS NOT NULL
        GROUP BY ALL HAVING COUNT(*) > 1)) AS duplicate_keys,
    (SELECT COUNT(*) FROM district_catalog WHERE district_id IS NULL) AS null_keys,
    (SELECT COUNT(*) FROM district_catalog WHERE district_name IS NULL OR zone IS NULL) AS null_required
UNION ALL SELECT 'incident_type_catalog',
    (SELECT COUNT(*) FROM (SELECT load_date, type_id FROM incident_type_catalog WHERE type_id IS NOT NULL
        GROUP BY ALL HAVING COUNT(*) > 1)),
    (SELECT COUNT(*) FROM incident_type_catalog WHERE type_id IS NULL), 0
UNION ALL SELECT 'severity_catalog',
    (SELECT COUNT(*) FROM (SELECT load_date, severity_id FROM severity_catalog WHERE severity_id IS NOT NULL
        GROUP BY ALL HAVING COUNT(*) > 1)),
    (SELECT COUNT(*) FROM severity_catalog WHERE severity_id IS NULL), 0
UNION ALL SELECT 'rain_band_catalog',
    (SELECT COUNT(*) FROM (SELECT load_date, band_id FROM rain_band_catalog WHERE band_id IS NOT NULL
        GROUP BY ALL HAVING COUNT(*) > 1)),
    (SELECT COUNT(*) FROM rain_band_catalog WHERE band_id IS NULL),
    (SELECT COUNT(*) FROM rain_band_catalog WHERE min_mm IS NULL OR max_mm IS NULL OR rain_band IS NULL)
UNION ALL SELECT 'day_part_catalog',
    (SELECT COUNT(*) FROM (SELECT load_date, part_id FROM day_part_catalog WHERE part_id IS NOT NULL
        GROUP BY ALL HAVING COUNT(*) > 1)),
    (SELECT COUNT(*) FROM day_part_catalog WHERE part_id IS NULL),
    (SELECT COUNT(*) FROM day_part_catalog WHERE start_hour IS NULL OR end_hour IS NULL OR day_part IS NULL)
