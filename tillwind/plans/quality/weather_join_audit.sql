-- uses: daily_weather
SELECT country, primary_city, strftime(order_ts, '%Y-%m') AS yyyy_mm,
       count(DISTINCT order_ts::DATE) AS sales_days,
       count(DISTINCT order_ts::DATE) FILTER (factor = 0) AS days_without_weather,
       max(factor) AS max_factor, coalesce(sum(order_total), 0) AS true_sales,
       coalesce(sum(order_total) FILTER (factor = 0), 0) AS lost_sales,
       coalesce(sum(order_total * factor), 0) AS joined_sales
FROM (SELECT *, (SELECT count(*) FROM daily_weather
                 WHERE date_valid_std = order_ts::DATE AND city_name = primary_city
                   AND country_desc = truck.country) AS factor
      FROM order_header JOIN truck USING (truck_id) WHERE order_ts IS NOT NULL)
GROUP BY ALL
