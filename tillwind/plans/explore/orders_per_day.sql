SELECT order_ts::DATE AS date, count(*) AS orders FROM order_header GROUP BY ALL
