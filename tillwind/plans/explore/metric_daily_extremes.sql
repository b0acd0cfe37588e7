-- uses: weather_metric_units
SELECT country, date_valid_std, min(temperature_celsius) AS coldest_celsius,
       max(precipitation_millimeters) AS wettest_millimeters
FROM weather_metric_units GROUP BY ALL
