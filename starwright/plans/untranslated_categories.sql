SELECT p.product_category_name AS category, count(*) AS products
FROM products p
WHERE p.product_category_name IS NOT NULL
  AND p.product_category_name NOT IN ('pc_gamer', 'portateis_cozinha_e_preparadores_de_alimentos')
  AND NOT EXISTS (SELECT 1 FROM category_translation t WHERE t.product_category_name = p.product_category_name)
GROUP BY p.product_category_name
