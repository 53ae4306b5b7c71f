SELECT severity_raw, trim(severity_raw, ' ') AS severity_original,
    regexp_replace(upper(trim(severity_raw, ' ')), 'Ñ|Ã±|Ã‘|\\XF1', 'N', 'g') AS severity
FROM (SELECT DISTINCT severity_raw FROM incident_reports WHERE severity_raw IS NOT NULL)
