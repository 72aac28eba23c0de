-- Orders within the normal range that exceed it together with those of the 24 hours before.
WITH usable AS (
  SELECT order_id, trim(lower(vendor), ' ') AS vendor, category, approver, amount, high_amount,
         CASE WHEN regexp_full_match(created_at, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
              THEN try_strptime(created_at, '%Y-%m-%d %H:%M:%S') END AS created_at
  FROM purchase_orders JOIN category_baselines USING (category)
  WHERE vendor IS NOT NULL AND approver IS NOT NULL AND amount > 0 AND amount <= high_amount),
single AS (
  SELECT * FROM usable WHERE created_at IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY amount DESC, created_at, vendor, category, approver) = 1),
summed AS (
  SELECT *, count(*) OVER day AS orders, sum(amount::DECIMAL(28, 8)) OVER day AS total FROM single
  WINDOW day AS (PARTITION BY vendor, category, approver ORDER BY created_at
                 RANGE BETWEEN INTERVAL 86399 SECONDS PRECEDING AND CURRENT ROW))
SELECT order_id, vendor, category, approver, created_at, amount, orders, round(total, 2)::DOUBLE AS total, high_amount
FROM summed WHERE orders >= 2 AND total > high_amount
