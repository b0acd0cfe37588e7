-- uses: analytics_orders
SELECT date, truck_brand_name, sum(price) AS sales FROM analytics_orders GROUP BY ALL
