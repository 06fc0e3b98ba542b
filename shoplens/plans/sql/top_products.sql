-- The ten products with the highest revenue. Names are not unique, so sales are summed per product id, then named.
WITH sold AS (
  SELECT product_id, sum(CAST(total_amount AS DECIMAL(18,2))) AS total, sum(quantity) AS units_sold
  FROM orders GROUP BY product_id
)
SELECT product_name, category, CAST(total AS DOUBLE) AS revenue, units_sold
FROM sold JOIN products USING (product_id)
ORDER BY total DESC, product_id
LIMIT 10
