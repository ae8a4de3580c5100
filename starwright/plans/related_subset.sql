WITH k AS (
    SELECT DISTINCT order_id FROM (
        SELECT order_id FROM shop_orders WHERE order_status = 'delivered' AND order_delivered_customer_date IS NULL
        UNION ALL SELECT order_id FROM order_payments WHERE payment_type = 'not_defined'
        UNION ALL SELECT order_id FROM (
            SELECT order_id FROM order_reviews WHERE order_id IS NOT NULL
            GROUP BY order_id HAVING count(*) > 1 ORDER BY order_id LIMIT 20)
    ) WHERE order_id IS NOT NULL
),
o AS (SELECT * FROM shop_orders WHERE order_id IN (SELECT order_id FROM k)),
i AS (SELECT * FROM order_items WHERE order_id IN (SELECT order_id FROM k))
SELECT 'shop_orders' AS "table", count(*) AS rows FROM o
UNION ALL SELECT 'order_items', count(*) FROM i
UNION ALL SELECT 'order_payments', count(*) FROM order_payments WHERE order_id IN (SELECT order_id FROM k)
UNION ALL SELECT 'order_reviews', count(*) FROM order_reviews WHERE order_id IN (SELECT order_id FROM k)
UNION ALL SELECT 'customers', count(*) FROM customers WHERE customer_id IN (SELECT customer_id FROM o)
UNION ALL SELECT 'products', count(*) FROM products WHERE product_id IN (SELECT product_id FROM i)
UNION ALL SELECT 'sellers', count(*) FROM sellers WHERE seller_id IN (SELECT seller_id FROM i)
UNION ALL SELECT 'category_translation', count(*) FROM category_translation
