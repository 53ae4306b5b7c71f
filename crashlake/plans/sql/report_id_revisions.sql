SELECT report_id, COUNT(DISTINCT load_date) AS loads,
    COUNT(DISTINCT struct_pack(case_id, time_raw, time_alt_raw, year_raw, month_raw, type_raw, severity_raw, road_layout,
        district_id, district_reported, neighborhood, parcel_code, address, address_coded, location, longitude, latitude)) AS versions,
    MIN(load_date) AS first_load, MAX(load_date) AS last_load
FROM incident_reports
WHERE report_id IS NOT NULL AND trim(report_id, ' ') <> ''
GROUP BY report_id HAVING COUNT(DISTINCT load_date) > 1
