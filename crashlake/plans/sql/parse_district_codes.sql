SELECT district_raw,
    CASE WHEN regexp_full_match(district_raw, ' *[+-]?[0-9]+(\.[0-9]+)? *')
        THEN TRY_CAST(regexp_extract(district_raw, '^ *([+-]?[0-9]+)', 1) AS INTEGER) END AS district_code
FROM (SELECT DISTINCT district_id AS district_raw FROM incident_reports)
