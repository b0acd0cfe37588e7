SELECT order_id, order_total - order_amount AS surcharge,
       surcharge * 100 / nullif(order_amount, 0) AS surcharge_percent
FROM order_header
