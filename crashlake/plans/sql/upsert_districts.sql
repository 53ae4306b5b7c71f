SELECT district_id, district_name, zone FROM district_catalog
WHERE load_date = (SELECT max(load_date) FROM district_catalog)
  AND district_id NOT IN (SELECT district_id FROM district_updates)
UNION ALL
SELECT district_id, district_name, zone FROM (
    SELECT *, row_number() OVER (PARTITION BY district_id ORDER BY changed_at DESC, district_name DESC, zone DESC) AS rn
    FROM district_updates
) WHERE rn = 1
