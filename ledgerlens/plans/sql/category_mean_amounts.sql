-- Mean non-null amount and row count per exact non-null category.
SELECT category, avg(amount) AS mean_amount, count(*) AS rows
FROM purchase_orders WHERE category IS NOT NULL GROUP BY category
