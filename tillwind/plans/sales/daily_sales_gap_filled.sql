-- uses: analytics_orders
SELECT date, coalesce(sum(price), 0) AS daily_sales
FROM (SELECT DATE '2022-02-01' + range::INT AS date FROM range(28))
LEFT JOIN (FROM analytics_orders WHERE country = 'Germany' AND primary_city = 'Hamburg')
    USING (date)
GROUP BY date
