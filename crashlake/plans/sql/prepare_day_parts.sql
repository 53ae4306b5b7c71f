SELECT * FROM day_parts
