WITH members AS (
    SELECT customer_id, if(max(order_ts) IS NULL, 'never_ordered', 'lapsed') AS status,
           max(order_ts)::DATE AS last_order_date,
           ((SELECT max(order_ts)::DATE FROM order_header) - max(order_ts)::DATE)::INT AS days_since
    FROM customer_loyalty LEFT JOIN order_header USING (customer_id)
    WHERE customer_id IS NOT NULL GROUP BY customer_id
)
SELECT * FROM members WHERE last_order_date IS NULL OR days_since > 60
