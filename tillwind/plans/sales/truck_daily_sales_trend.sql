WITH calendars AS (
    SELECT truck_id,
           unnest((SELECT generate_series(min(order_ts)::DATE, max(order_ts)::DATE, INTERVAL 1 DAY)
                   FROM order_header))::DATE AS date
    FROM (SELECT DISTINCT truck_id FROM truck WHERE truck_id IS NOT NULL)
),
days AS (
    SELECT truck_id, date, count(order_ts) AS orders, coalesce(sum(order_total), 0) AS daily_sales
    FROM calendars
    LEFT JOIN (SELECT *, order_ts::DATE AS date FROM order_header) USING (truck_id, date)
    GROUP BY ALL
)
SELECT *, sum(daily_sales) OVER (in_order ROWS 6 PRECEDING) AS sales_7_days,
       daily_sales - lag(daily_sales, 7) OVER in_order AS change_from_last_week
FROM days WINDOW in_order AS (PARTITION BY truck_id ORDER BY date)
