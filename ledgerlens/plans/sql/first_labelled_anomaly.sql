-- The labelled anomaly with the smallest order number and its first reason.
SELECT order_id, anomaly_reason FROM purchase_orders WHERE is_anomaly = 1
ORDER BY TRY_CAST(substr(order_id, 4) AS DECIMAL(38, 0)) NULLS LAST, order_id, anomaly_reason NULLS LAST
LIMIT 1
