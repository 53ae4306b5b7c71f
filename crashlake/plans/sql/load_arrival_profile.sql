SELECT load_date, CAST(year(incident_ts) AS INTEGER) AS incident_year, CAST(month(incident_ts) AS INTEGER) AS incident_month,
    COUNT(*) AS rows,
    COUNT(DISTINCT CASE WHEN report_id IS NOT NULL AND trim(report_id, ' ') <> '' THEN report_id END) AS distinct_ids
FROM valid_incidents GROUP BY ALL
