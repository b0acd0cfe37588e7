SELECT order_id, order_ts,
       if(served SIMILAR TO '\d{4}-\d\d-\d\d ([01]\d|2[0-3])(:[0-5]\d){2}',
          try_cast(served AS TIMESTAMP), NULL)
           AS served_at,
       date_diff('second', date_trunc('second', order_ts), served_at) AS wait_seconds,
       if(tax SIMILAR TO '-?\d{1,34}(\.\d{1,4})?', tax, NULL)::DECIMAL(38, 4) AS tax_amount,
       if(discount SIMILAR TO '-?\d{1,34}(\.\d{1,4})?', discount, NULL)::DECIMAL(38, 4)
           AS discount_amount,
       if(served <> '' AND served_at IS NULL, 1, 0) + if(tax <> '' AND tax_amount IS NULL, 1, 0)
           + if(discount <> '' AND discount_amount IS NULL, 1, 0) AS unreadable_fields
FROM (SELECT *, trim(served_ts, ' ') AS served, trim(order_tax_amount, ' ') AS tax,
             trim(order_discount_amount, ' ') AS discount
      FROM order_header)
