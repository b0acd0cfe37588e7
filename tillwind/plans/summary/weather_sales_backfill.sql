-- uses: weather_sales_daily
SELECT * REPLACE (daily_sales::DECIMAL(38, 2) AS daily_sales,
                  max_wind_speed_100m_mph::DECIMAL(38, 2) AS max_wind_speed_100m_mph),
       TIMESTAMP '2022-03-07' AS last_updated
FROM weather_sales_daily
