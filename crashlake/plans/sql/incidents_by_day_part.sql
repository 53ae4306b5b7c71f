SELECT p.day_part, COUNT(*) AS incidents
FROM enriched_incidents e
LEFT JOIN (
    SELECT h AS hour_of_day, arg_min(day_part, struct_pack(start_hour, part_id)) AS day_part
    FROM day_parts, range(0, 24) AS hours(h)
    WHERE h BETWEEN start_hour AND end_hour GROUP BY h
) p ON p.hour_of_day = hour(e.incident_ts)
GROUP BY p.day_part ORDER BY incidents DESC, p.day_part ASC NULLS LAST
