SELECT customer_id, first_name, last_name, e_mail, phone_number FROM customer_loyalty
UNION ALL BY NAME SELECT franchise_id, first_name, last_name, e_mail, phone_number FROM franchise
