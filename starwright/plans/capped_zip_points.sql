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
i AS (SELECT * FROM order_items WHERE order_id IN (SELECT order_id FROM k)),
z AS (
    SELECT customer_zip_code_prefix AS zip FROM customers WHERE customer_id IN (SELECT customer_id FROM o)
    UNION SELECT seller_zip_code_prefix FROM sellers WHERE seller_id IN (SELECT seller_id FROM i)
)
SELECT geolocation_zip_code_prefix, geolocation_lat, geolocation_lng, geolocation_city, geolocation_state
FROM geolocation
WHERE geolocation_zip_code_prefix IN (SELECT zip FROM z WHERE zip IS NOT NULL)
QUALIFY row_number() OVER (PARTITION BY geolocation_zip_code_prefix
    ORDER BY geolocation_lat NULLS LAST, geolocation_lng NULLS LAST,
             geolocation_city NULLS LAST, geolocation_state NULLS LAST) <= 5
