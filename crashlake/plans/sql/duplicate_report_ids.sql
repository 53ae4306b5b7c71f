SELECT report_id, COUNT(*) AS occurrences FROM enriched_incidents
WHERE report_id IS NOT NULL AND trim(report_id, ' ') <> ''
GROUP BY report_id HAVING COUNT(*) > 1 ORDER BY occurrences DESC, report_id ASC LIMIT 50
