-- Two select-list items: a row's readings less its averages.
CASE WHEN abs(temperature - avg_temperature) < 1e12
     THEN round((temperature - avg_temperature)::DECIMAL(19, 6), 2)::DOUBLE END AS temp_deviation,
CASE WHEN abs(air_quality_index - avg_air_quality) < 1e12
     THEN round((air_quality_index - avg_air_quality)::DECIMAL(19, 6), 2)::DOUBLE END AS aqi_deviation
