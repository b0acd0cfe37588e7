SELECT *,
       order_detail_id IS NOT NULL
           AND count(*) OVER (PARTITION BY order_detail_id) > 1 AS id_conflict
FROM (SELECT *, count(*) AS copies FROM order_detail GROUP BY ALL)
