SELECT * FROM clean_weather_hours
