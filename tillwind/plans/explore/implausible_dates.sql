SELECT count(*) AS orders, count(*) FILTER (order_ts > current_localtimestamp()) AS dated_ahead,
       count(*) FILTER (order_ts IS NULL) AS undated
FROM order_header
