SELECT district_id, district_name, zone FROM districts ORDER BY district_id
