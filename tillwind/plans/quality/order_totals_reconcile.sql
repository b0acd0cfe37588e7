SELECT order_id,
       CASE WHEN headers IS NULL THEN 'no_header' WHEN lines IS NULL THEN 'no_lines'
            WHEN headers > 1 THEN 'repeated_header'
            WHEN order_amount IS NULL OR line_amount IS NULL THEN 'amount_missing'
            WHEN order_amount <> line_amount THEN 'amount_differs' END AS problem,
       coalesce(headers, 0) AS header_rows, coalesce(lines, 0) AS line_rows, order_amount,
       line_amount
FROM (SELECT order_id, count(*) AS headers, max(order_amount) AS order_amount
      FROM order_header GROUP BY ALL)
FULL JOIN (SELECT order_id, count(*) AS lines, sum(price) AS line_amount
           FROM order_detail GROUP BY ALL) USING (order_id)
WHERE order_id IS NOT NULL AND problem IS NOT NULL
