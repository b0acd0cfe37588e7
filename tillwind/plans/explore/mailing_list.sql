SELECT customer_id AS card, first_name, e_mail AS email, preferred_language AS language
FROM customer_loyalty
