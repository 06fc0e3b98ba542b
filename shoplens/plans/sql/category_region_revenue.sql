-- Revenue and distinct orders per product category and customer region.
SELECT p.category, c.region,
       CAST(SUM(CAST(o.total_amount AS DECIMAL(18,2))) AS DOUBLE) AS revenue,
       COUNT(DISTINCT o.order_id) AS orders
FROM orders o
JOIN products p ON o.product_id = p.product_id
JOIN customers c ON o.customer_id = c.customer_id
GROUP BY p.category, c.region
ORDER BY revenue DESC, p.category, c.region
