SELECT strftime(order_ts, '%Y-%m') AS yyyy_mm, count(*) AS orders FROM order_header GROUP BY ALL
