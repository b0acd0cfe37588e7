SELECT header.order_id, header.truck_id, order_ts, order_detail_id, line_number, truck_brand_name,
       menu_type, primary_city, truck.region, truck.country, franchise_flag, truck.franchise_id,
       franchise.first_name AS franchisee_first_name, franchise.last_name AS franchisee_last_name,
       spot.location_id, card.customer_id, card.first_name, card.last_name, card.e_mail,
       card.phone_number, children_count, gender, marital_status, line.menu_item_id, menu_item_name,
       quantity, unit_price, price, order_amount, order_tax_amount, order_discount_amount,
       order_total
FROM order_detail AS line
JOIN order_header AS header USING (order_id)
JOIN truck USING (truck_id)
JOIN menu USING (menu_item_id)
JOIN franchise USING (franchise_id)
JOIN truck_location AS spot ON header.location_id = spot.location_id::DOUBLE
LEFT JOIN customer_loyalty AS card USING (customer_id)
