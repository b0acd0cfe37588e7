-- uses: weather_metric_units
SELECT country, postal_code, date_valid_std, precipitation_millimeters AS millimeters
FROM weather_metric_units
