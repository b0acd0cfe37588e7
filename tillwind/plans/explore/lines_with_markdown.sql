SELECT *, quantity * unit_price - price AS markdown FROM order_detail
