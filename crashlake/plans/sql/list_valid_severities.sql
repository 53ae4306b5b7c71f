SELECT severity_id, spelling, severity, severity_rank, severity_description FROM severity_catalog
WHERE load_date = (SELECT max(load_date) FROM severity_catalog) AND is_valid = 1
ORDER BY severity_rank, severity_id
