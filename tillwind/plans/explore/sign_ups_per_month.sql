SELECT year(sign_up_date)::INT AS year, month(sign_up_date)::INT AS month, count(*) AS cards
FROM customer_loyalty GROUP BY ALL
