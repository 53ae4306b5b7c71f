SELECT * FROM rain_bands
