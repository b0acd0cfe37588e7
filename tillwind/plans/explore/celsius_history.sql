-- uses: weather_metric_units
SELECT country, postal_code, date_valid_std, temperature_celsius AS celsius
FROM weather_metric_units
