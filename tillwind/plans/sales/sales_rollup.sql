-- uses: harmonized_orders
SELECT (3 - grouping(country) - grouping(primary_city) - grouping(yyyy_mm))::INT AS level, country,
       primary_city, yyyy_mm, count(*) AS lines, count(DISTINCT order_id) AS orders,
       count(DISTINCT customer_id) AS members, coalesce(sum(price), 0) AS sales
FROM (SELECT *, strftime(order_ts, '%Y-%m') AS yyyy_mm FROM harmonized_orders)
GROUP BY ROLLUP (country, primary_city, yyyy_mm) HAVING count(*) > 0
