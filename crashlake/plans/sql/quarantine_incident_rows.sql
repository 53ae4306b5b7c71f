SELECT report_id, case_id, time_raw, time_alt_raw, year_raw, month_raw, type_raw, severity_raw, road_layout,
    district_id, district_reported, neighborhood, parcel_code, address, address_coded, location, longitude, latitude,
    load_date,
    CASE WHEN type_raw IS NULL OR severity_raw IS NULL THEN 'MISSING_LABEL'
         WHEN upper(trim(type_raw, ' ')) = 'CLASE_ACCIDENTE' OR upper(trim(severity_raw, ' ')) = 'GRAVEDAD_ACCIDENTE'
             THEN 'REPEATED_HEADER'
         ELSE 'BAD_TIME' END AS reason
FROM parsed_incidents
WHERE type_raw IS NULL OR severity_raw IS NULL
   OR upper(trim(type_raw, ' ')) = 'CLASE_ACCIDENTE' OR upper(trim(severity_raw, ' ')) = 'GRAVEDAD_ACCIDENTE'
   OR incident_ts IS NULL
UNION ALL
SELECT report_id, case_id, time_raw, time_alt_raw, year_raw, month_raw, type_raw, severity_raw, road_layout,
    district_id, district_reported, neighborhood, parcel_code, address, address_coded, location, longitude, latitude,
    load_date, 'SUPERSEDED' AS reason
FROM ranked_incidents WHERE rn > 1
