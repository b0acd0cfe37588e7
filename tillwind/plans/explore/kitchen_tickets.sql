SELECT order_detail_id, 'Order ' || order_id || ': ' || quantity || ' x ' || menu_item_id AS ticket
FROM order_detail
