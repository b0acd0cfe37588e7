SELECT country, postal_code, date_valid_std, measure, value::DECIMAL(6, 2) AS value
FROM history_day UNPIVOT INCLUDE NULLS (
    value FOR measure IN (avg_temperature_air_2m_f, tot_precipitation_in, max_wind_speed_100m_mph))
