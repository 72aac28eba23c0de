-- Distinct non-null department and category values numbered from 0 in code-point order.
SELECT column_name, value,
       CAST(row_number() OVER (PARTITION BY column_name ORDER BY value) - 1 AS INTEGER) AS code
FROM (SELECT DISTINCT 'department' AS column_name, department AS value FROM purchase_orders WHERE department IS NOT NULL
      UNION
      SELECT DISTINCT 'category' AS column_name, category AS value FROM purchase_orders WHERE category IS NOT NULL) v
