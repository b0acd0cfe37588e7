SELECT customer_id,
       if(children_count SIMILAR TO '\d+\+?', try_cast(rtrim(children_count, '+') AS INT), NULL)
           AS children
FROM customer_loyalty
