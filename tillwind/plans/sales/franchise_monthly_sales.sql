WITH months AS (
    SELECT franchise_id, date_trunc('month', order_ts) AS month, count(DISTINCT truck_id) AS trucks,
           count(*) AS orders, coalesce(sum(order_total), 0) AS sales
    FROM order_header JOIN truck USING (truck_id) WHERE order_ts IS NOT NULL
    GROUP BY ALL
)
SELECT this.franchise_id, strftime(this.month, '%Y-%m') AS yyyy_mm, this.trucks, this.orders,
       this.sales, earlier.sales AS previous_sales,
       if(earlier.sales > 0, this.sales / earlier.sales - 1, NULL) AS growth
FROM months AS this
LEFT JOIN months AS earlier ON earlier.franchise_id IS NOT DISTINCT FROM this.franchise_id
    AND earlier.month + INTERVAL 1 MONTH = this.month
