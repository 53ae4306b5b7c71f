SELECT weather_date, rain_mm, precipitation_mm, mean_hourly_rain_mm, rainy_hours, daylight_share FROM daily_weather
