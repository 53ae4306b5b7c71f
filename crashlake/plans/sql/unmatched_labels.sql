SELECT kind, label, COUNT(*) AS incidents FROM (
    SELECT 'type' AS kind, incident_type AS label FROM enriched_incidents WHERE type_category IS NULL
    UNION ALL
    SELECT 'severity' AS kind, severity AS label FROM enriched_incidents WHERE severity_rank IS NULL
) GROUP BY ALL ORDER BY kind, incidents DESC, label ASC NULLS LAST
