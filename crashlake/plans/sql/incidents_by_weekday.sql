SELECT CAST(isodow(incident_date) AS INTEGER) AS weekday, COUNT(*) AS incidents
FROM enriched_incidents GROUP BY 1 ORDER BY weekday
