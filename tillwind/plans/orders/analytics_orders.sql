-- uses: harmonized_orders
SELECT order_ts::DATE AS date, * FROM harmonized_orders
