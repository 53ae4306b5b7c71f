-- Shared definitions for the reference queries (DuckDB), over the input tables
-- registered as views under their own names. Each reference query is this
-- prelude followed by its own SELECT.
parsed_incidents AS (
    SELECT * EXCLUDE (p),
        CASE
            WHEN regexp_full_match(time_raw, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}( ([01]?[0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9])?')
                THEN TRY(make_timestamp(CAST(p[3] AS BIGINT), CAST(p[2] AS BIGINT), CAST(p[1] AS BIGINT),
                    COALESCE(CAST(p[4] AS BIGINT), 0), COALESCE(CAST(p[5] AS BIGINT), 0), COALESCE(CAST(p[6] AS DOUBLE), 0)))
            WHEN regexp_full_match(time_raw, '[0-9]{4}-[0-9]{2}-[0-9]{2}([ T]([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9])?')
                THEN TRY(make_timestamp(CAST(p[1] AS BIGINT), CAST(p[2] AS BIGINT), CAST(p[3] AS BIGINT),
                    COALESCE(CAST(p[4] AS BIGINT), 0), COALESCE(CAST(p[5] AS BIGINT), 0), COALESCE(CAST(p[6] AS DOUBLE), 0)))
        END AS incident_ts
    FROM (SELECT *, string_split_regex(time_raw, '[-/ :T]') AS p FROM incident_reports)
),
valid_incidents AS (
    SELECT * FROM parsed_incidents
    WHERE type_raw IS NOT NULL AND severity_raw IS NOT NULL
      AND upper(trim(type_raw, ' ')) <> 'CLASE_ACCIDENTE'
      AND upper(trim(severity_raw, ' ')) <> 'GRAVEDAD_ACCIDENTE'
      AND incident_ts IS NOT NULL
),
ranked_incidents AS (
    SELECT *, row_number() OVER (
        PARTITION BY report_id,
            CASE WHEN report_id IS NULL OR trim(report_id, ' ') = '' THEN struct_pack(case_id, time_raw, time_alt_raw,
                year_raw, month_raw, type_raw, severity_raw, road_layout, district_id, district_reported, neighborhood,
                parcel_code, address, address_coded, location, longitude, latitude) END
        ORDER BY load_date DESC NULLS LAST, report_id ASC NULLS LAST, case_id ASC NULLS LAST, time_raw ASC NULLS LAST,
            time_alt_raw ASC NULLS LAST, year_raw ASC NULLS LAST, month_raw ASC NULLS LAST, type_raw ASC NULLS LAST,
            severity_raw ASC NULLS LAST, road_layout ASC NULLS LAST, district_id ASC NULLS LAST,
            district_reported ASC NULLS LAST, neighborhood ASC NULLS LAST, parcel_code ASC NULLS LAST,
            address ASC NULLS LAST, address_coded ASC NULLS LAST, location ASC NULLS LAST,
            longitude ASC NULLS LAST, latitude ASC NULLS LAST) AS rn
    FROM valid_incidents
),
clean_incidents AS (
    SELECT report_id, case_id, time_raw, time_alt_raw, year_raw, month_raw, type_raw, severity_raw, road_layout,
        CASE WHEN regexp_full_match(district_id, ' *[+-]?[0-9]+(\.[0-9]+)? *')
            THEN TRY_CAST(regexp_extract(district_id, '^ *([+-]?[0-9]+)', 1) AS INTEGER) END AS district_id,
        upper(trim(district_reported, ' ')) AS district_reported,
        upper(trim(neighborhood, ' ')) AS neighborhood,
        parcel_code, address, address_coded, location,
        CASE WHEN regexp_full_match(longitude, '-?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(longitude AS DOUBLE) END AS longitude,
        CASE WHEN regexp_full_match(latitude, '-?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(latitude AS DOUBLE) END AS latitude,
        load_date, incident_ts,
        CAST(incident_ts AS DATE) AS incident_date,
        CAST(year(incident_ts) AS INTEGER) AS incident_year,
        CAST(month(incident_ts) AS INTEGER) AS incident_month,
        trim(type_raw, ' ') AS type_original,
        CASE WHEN translate(upper(trim(type_raw, ' ')), 'ÁÉÍÓÚÜÑ', 'AEIOUUN') = 'CAIDA DE OCUPANTE' THEN 'CAIDA OCUPANTE'
            ELSE translate(upper(trim(type_raw, ' ')), 'ÁÉÍÓÚÜÑ', 'AEIOUUN') END AS incident_type,
        trim(severity_raw, ' ') AS severity_original,
        regexp_replace(upper(trim(severity_raw, ' ')), 'Ñ|Ã±|Ã‘|\\XF1', 'N', 'g') AS severity
    FROM ranked_incidents WHERE rn = 1
),
weather_parsed AS (
    SELECT
        CASE WHEN regexp_full_match(time_raw,
                '[0-9]{4}-[0-9]{2}-[0-9]{2}(T([01][0-9]|2[0-3]):[0-5][0-9]| ([01][0-9]|2[0-3]):[0-5][0-9](:[0-5][0-9])?)')
            THEN TRY(make_timestamp(CAST(p[1] AS BIGINT), CAST(p[2] AS BIGINT), CAST(p[3] AS BIGINT),
                CAST(p[4] AS BIGINT), CAST(p[5] AS BIGINT), COALESCE(CAST(p[6] AS DOUBLE), 0))) END AS observed_ts,
        time_raw, rain, precipitation, is_day, source_year
    FROM (SELECT *, string_split_regex(time_raw, '[-/ :T]') AS p FROM weather_hours)
),
clean_weather_hours AS (
    SELECT observed_ts, CAST(observed_ts AS DATE) AS observed_date, rain, precipitation, is_day, source_year
    FROM (
        SELECT *, row_number() OVER (PARTITION BY observed_ts ORDER BY rain ASC NULLS LAST,
            precipitation ASC NULLS LAST, is_day ASC NULLS LAST, source_year ASC NULLS LAST) AS rn
        FROM weather_parsed WHERE observed_ts IS NOT NULL
    ) WHERE rn = 1
),
daily_weather_exact AS (
    SELECT observed_date AS weather_date,
        SUM(CAST(rain AS DECIMAL(12, 2))) AS rain_exact,
        SUM(CAST(precipitation AS DECIMAL(12, 2))) AS precipitation_exact,
        COUNT(rain) AS rain_values,
        CAST(COUNT(*) FILTER (WHERE rain > 0) AS BIGINT) AS rainy_hours,
        SUM(is_day) AS day_hours,
        COUNT(is_day) AS day_values
    FROM clean_weather_hours GROUP BY observed_date
),
daily_weather AS (
    SELECT weather_date,
        CAST(rain_exact AS DOUBLE) AS rain_mm,
        CAST(precipitation_exact AS DOUBLE) AS precipitation_mm,
        CASE WHEN rain_values > 0 THEN CAST(rain_exact AS DOUBLE) / rain_values END AS mean_hourly_rain_mm,
        rainy_hours,
        CASE WHEN day_values > 0 THEN CAST(day_hours AS DOUBLE) / day_values END AS daylight_share,
        rain_exact
    FROM daily_weather_exact
),
districts AS (
    SELECT district_id, district_name, zone FROM (
        SELECT district_id, upper(trim(district_name, ' ')) AS district_name, upper(trim(zone, ' ')) AS zone,
            row_number() OVER (PARTITION BY district_id ORDER BY upper(trim(district_name, ' ')) ASC NULLS LAST,
                upper(trim(zone, ' ')) ASC NULLS LAST) AS rn
        FROM district_catalog
        WHERE load_date = (SELECT max(load_date) FROM district_catalog) AND district_id IS NOT NULL
    ) WHERE rn = 1
),
incident_types AS (
    SELECT incident_type, type_category, risk_level FROM (
        SELECT upper(trim(incident_type, ' ')) AS incident_type, upper(trim(type_category, ' ')) AS type_category,
            upper(trim(risk_level, ' ')) AS risk_level,
            row_number() OVER (PARTITION BY upper(trim(incident_type, ' ')) ORDER BY type_id ASC NULLS LAST) AS rn
        FROM incident_type_catalog
        WHERE load_date = (SELECT max(load_date) FROM incident_type_catalog) AND is_valid = 1 AND incident_type IS NOT NULL
    ) WHERE rn = 1
),
severities AS (
    SELECT severity, severity_rank, severity_description FROM (
        SELECT upper(trim(severity, ' ')) AS severity, severity_rank, severity_description,
            row_number() OVER (PARTITION BY upper(trim(severity, ' ')) ORDER BY severity_id ASC NULLS LAST) AS rn
        FROM severity_catalog
        WHERE load_date = (SELECT max(load_date) FROM severity_catalog) AND is_valid = 1 AND severity IS NOT NULL
    ) WHERE rn = 1
),
rain_bands AS (
    SELECT DISTINCT min_mm, max_mm, upper(trim(rain_band, ' ')) AS rain_band
    FROM rain_band_catalog
    WHERE load_date = (SELECT max(load_date) FROM rain_band_catalog) AND rain_band IS NOT NULL
),
day_parts AS (
    SELECT part_id, start_hour, end_hour, day_part FROM (
        SELECT part_id, start_hour, end_hour, upper(trim(day_part, ' ')) AS day_part,
            row_number() OVER (PARTITION BY part_id ORDER BY start_hour ASC NULLS LAST, end_hour ASC NULLS LAST,
                upper(trim(day_part, ' ')) ASC NULLS LAST) AS rn
        FROM day_part_catalog
        WHERE load_date = (SELECT max(load_date) FROM day_part_catalog) AND part_id IS NOT NULL
    ) WHERE rn = 1
),
banded_days AS (
    SELECT d.*, b.rain_band
    FROM daily_weather d LEFT JOIN rain_bands b ON d.rain_exact >= b.min_mm AND d.rain_exact <= b.max_mm
),
enriched_incidents AS (
    SELECT c.report_id, c.case_id, c.incident_date, c.incident_ts, c.type_original, c.incident_type,
        t.type_category, t.risk_level, c.severity_original, c.severity, s.severity_rank, s.severity_description,
        c.district_id, d.district_name, d.zone, c.neighborhood, c.address, c.latitude, c.longitude,
        w.rain_mm, w.precipitation_mm, w.mean_hourly_rain_mm, w.rainy_hours, w.rain_band,
        c.incident_year, c.incident_month
    FROM clean_incidents c
    LEFT JOIN banded_days w ON w.weather_date = c.incident_date
    LEFT JOIN districts d ON d.district_id = c.district_id
    LEFT JOIN incident_types t ON t.incident_type = c.incident_type
    LEFT JOIN severities s ON s.severity = c.severity
)
