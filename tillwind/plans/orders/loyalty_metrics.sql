SELECT customer_id, city, country, first_name, last_name, phone_number, e_mail,
       sum(order_total) AS total_sales,
       list_sort(list_distinct(list(location_id))) AS visited_location_ids_array
FROM customer_loyalty JOIN order_header USING (customer_id)
GROUP BY ALL
