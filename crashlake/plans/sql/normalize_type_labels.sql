SELECT type_raw, trim(type_raw, ' ') AS type_original,
    CASE WHEN translate(upper(trim(type_raw, ' ')), 'ÁÉÍÓÚÜÑ', 'AEIOUUN') = 'CAIDA DE OCUPANTE' THEN 'CAIDA OCUPANTE'
        ELSE translate(upper(trim(type_raw, ' ')), 'ÁÉÍÓÚÜÑ', 'AEIOUUN') END AS incident_type
FROM (SELECT DISTINCT type_raw FROM incident_reports WHERE type_raw IS NOT NULL)
