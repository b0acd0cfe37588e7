SELECT postal_code, country, date_valid_std, avg_temperature_air_2m_f, tot_precipitation_in,
       ((avg_temperature_air_2m_f - 32) * 5 / 9)::DECIMAL(35, 4) AS temperature_celsius,
       (tot_precipitation_in * 25.4)::DECIMAL(35, 4) AS precipitation_millimeters
FROM history_day
