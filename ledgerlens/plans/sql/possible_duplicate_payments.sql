-- Different orders with the same vendor and amount.
WITH bills AS (
  SELECT trim(lower(vendor), ' ') AS vendor, amount, order_id,
         min(CASE WHEN regexp_full_match(created_at, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
                  THEN try_strptime(created_at, '%Y-%m-%d %H:%M:%S') END) AS created_at
  FROM purchase_orders WHERE vendor IS NOT NULL AND amount IS NOT NULL GROUP BY ALL)
SELECT vendor, amount, order_id, created_at, count(*) OVER (PARTITION BY vendor, amount) AS orders,
       row_number() OVER (PARTITION BY vendor, amount ORDER BY created_at NULLS LAST, order_id) AS position
FROM bills QUALIFY orders > 1
