-- Bills of at least four times the usual amount: the vendor's own median in the category, or the
-- category's where the vendor has fewer than five bills there.
WITH bills AS (
  SELECT DISTINCT order_id, trim(lower(vendor), ' ') AS vendor, category, amount FROM purchase_orders
  WHERE vendor IS NOT NULL AND category IS NOT NULL AND amount > 0 AND isfinite(amount)),
usual AS (
  SELECT *, count(*) OVER own AS n, median(amount) OVER own AS own_usual,
         median(amount) OVER (PARTITION BY category) AS general_usual
  FROM bills WINDOW own AS (PARTITION BY vendor, category)),
judged AS (SELECT *, CASE WHEN n >= 5 THEN own_usual ELSE general_usual END AS usual_amount FROM usual)
SELECT order_id, vendor, category, amount, usual_amount, amount / usual_amount AS ratio
FROM judged WHERE amount / usual_amount >= 4
