WITH members AS (
    SELECT *, count(*) OVER (PARTITION BY joined) AS cohort_members
    FROM (SELECT customer_id, date_trunc('month', min(sign_up_date)) AS joined
          FROM customer_loyalty WHERE customer_id IS NOT NULL GROUP BY ALL)
)
SELECT strftime(joined, '%Y-%m') AS cohort,
       date_diff('month', joined, order_ts)::INT AS months_since,
       cohort_members, count(DISTINCT customer_id) AS active_members,
       active_members / cohort_members AS retention, coalesce(sum(order_total), 0) AS sales
FROM members JOIN order_header USING (customer_id) WHERE order_ts >= joined
GROUP BY 1, 2, 3
