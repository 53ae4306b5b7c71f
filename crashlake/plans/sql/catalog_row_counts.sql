SELECT 'district_catalog' AS table_name, COUNT(*) AS rows FROM district_catalog
    WHERE load_date = (SELECT max(load_date) FROM district_catalog)
UNION ALL SELECT 'incident_type_catalog', COUNT(*) FROM incident_type_catalog
    WHERE load_date = (SELECT max(load_date) FROM incident_type_catalog)
UNION ALL SELECT 'severity_catalog', COUNT(*) FROM severity_catalog
    WHERE load_date = (SELECT max(load_date) FROM severity_catalog)
UNION ALL SELECT 'rain_band_catalog', COUNT(*) FROM rain_band_catalog
    WHERE load_date = (SELECT max(load_date) FROM rain_band_catalog)
UNION ALL SELECT 'day_part_catalog', COUNT(*) FROM day_part_catalog
    WHERE load_date = (SELECT max(load_date) FROM day_part_catalog)
