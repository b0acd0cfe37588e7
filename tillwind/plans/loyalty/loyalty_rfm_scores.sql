SELECT *,
       ceil(5 * count(*) OVER (ORDER BY last_order_date) / count(*) OVER ())::INT AS recency_score,
       ceil(5 * count(*) OVER (ORDER BY orders) / count(*) OVER ())::INT AS frequency_score,
       ceil(5 * count(*) OVER (ORDER BY spend) / count(*) OVER ())::INT AS spend_score
FROM (SELECT customer_id, max(order_ts)::DATE AS last_order_date, count(*) AS orders,
             coalesce(sum(order_total), 0) AS spend
      FROM order_header SEMI JOIN customer_loyalty USING (customer_id)
      WHERE order_ts IS NOT NULL GROUP BY ALL)
