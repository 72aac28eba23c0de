-- Orders with an order id and labelled anomalies per exact non-null department.
SELECT department, count(order_id) AS total, CAST(coalesce(sum(is_anomaly), 0) AS BIGINT) AS anomalies
FROM purchase_orders WHERE department IS NOT NULL GROUP BY department
