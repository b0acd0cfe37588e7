-- uses: load_order_details
SELECT * FROM order_detail UNION ALL BY NAME SELECT * FROM load_order_details
