WITH quotes AS (
    SELECT currency, rate_date, arg_max(usd_per_unit, rate_id) AS usd_per_unit
    FROM exchange_rates
    WHERE currency IS NOT NULL AND rate_date IS NOT NULL AND usd_per_unit > 0
    GROUP BY ALL
),
lines AS (
    SELECT order_ts::DATE AS date, primary_city AS city_name, country AS country_desc,
           order_currency, price
    FROM order_detail JOIN order_header USING (order_id) JOIN truck USING (truck_id)
    WHERE order_ts IS NOT NULL AND primary_city IS NOT NULL AND country IS NOT NULL
),
rated AS (
    SELECT lines.*, IF(order_currency = 'USD', 1, usd_per_unit)::DECIMAL(12, 6) AS rate
    FROM lines ASOF LEFT JOIN quotes ON order_currency = currency AND date >= rate_date
)
SELECT date, city_name, country_desc, count(*) AS lines,
       count(*) - count(rate) AS unconverted_lines,
       coalesce(sum(price::DECIMAL(25, 4) * rate), 0)::DECIMAL(38, 4) AS daily_sales_usd
FROM rated
GROUP BY ALL
