SELECT order_id, order_ts, (order_ts - INTERVAL 4 HOUR)::DATE AS business_day,
       business_day - 7 AS week_before
FROM order_header
