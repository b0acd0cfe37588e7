-- uses: weather_sales_daily
SELECT date,
       unnest(['Daily Sales ($ millions)', 'Avg Temperature (°F)', 'Avg Precipitation (in)',
               'Max Wind Speed (mph)']) AS measure,
       unnest([daily_sales / 1e6, avg_temperature_fahrenheit, avg_precipitation_inches,
               max_wind_speed_100m_mph]) AS value
FROM weather_sales_daily
