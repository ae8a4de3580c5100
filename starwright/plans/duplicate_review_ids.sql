SELECT review_id, count(*) AS rows, count(DISTINCT order_id) AS orders
FROM order_reviews GROUP BY review_id HAVING count(*) >= 2
