SELECT DISTINCT order_id FROM (
    SELECT order_id FROM shop_orders WHERE order_status = 'delivered' AND order_delivered_customer_date IS NULL
    UNION ALL SELECT order_id FROM order_payments WHERE payment_type = 'not_defined'
    UNION ALL SELECT order_id FROM (
        SELECT order_id FROM order_reviews WHERE order_id IS NOT NULL
        GROUP BY order_id HAVING count(*) > 1 ORDER BY order_id LIMIT 20)
) WHERE order_id IS NOT NULL
