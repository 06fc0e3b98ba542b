-- The orders table holds one row per order, so counting rows counts orders.
-- Monthly revenue and distinct orders over the warehouse orders table; undated orders form the null month, first.
SELECT date_format(order_date, 'yyyy-MM') AS month,
       CAST(ROUND(SUM(CAST(total_amount AS DECIMAL(18,2))), 2) AS DOUBLE) AS revenue,
       COUNT(order_id) AS orders
FROM orders
GROUP BY date_format(order_date, 'yyyy-MM')
ORDER BY month ASC NULLS FIRST
