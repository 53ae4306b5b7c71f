SELECT min_mm, max_mm, rain_band FROM rain_bands ORDER BY min_mm, max_mm, rain_band
