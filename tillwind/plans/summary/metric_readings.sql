-- uses: daily_weather
-- Readings with their measures in whole ten-thousandths, in which means can be rounded exactly.
SELECT date_valid_std AS date, city_name, country_desc, city, yyyy_mm,
       (avg_temperature_air_2m_f * 10000)::BIGINT AS f,
       round((avg_temperature_air_2m_f - 32) * 50000 / 9)::BIGINT AS c,
       (tot_precipitation_in * 10000)::BIGINT AS i,
       (tot_precipitation_in * 254000)::BIGINT AS mm,
       max_wind_speed_100m_mph AS wind
FROM daily_weather
