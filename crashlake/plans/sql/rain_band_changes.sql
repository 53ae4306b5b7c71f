SELECT min_mm, max_mm, rain_band, CASE WHEN in_new THEN 'ADDED' ELSE 'REMOVED' END AS change FROM (
    SELECT min_mm, max_mm, rain_band, bool_or(age = 1) AS in_new, bool_or(age = 2) AS in_old FROM (
        SELECT DISTINCT min_mm, max_mm, upper(trim(rain_band, ' ')) AS rain_band, a.age
        FROM rain_band_catalog c
        JOIN (SELECT load_date, row_number() OVER (ORDER BY load_date DESC) AS age
              FROM (SELECT DISTINCT load_date FROM rain_band_catalog)) a USING (load_date)
        WHERE a.age <= 2 AND rain_band IS NOT NULL
    ) GROUP BY ALL
) WHERE in_new <> in_old
