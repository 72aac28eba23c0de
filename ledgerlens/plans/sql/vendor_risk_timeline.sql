-- Predictions and flags per vendor and week.
SELECT o.vendor, date_trunc('week', p.timestamp)::DATE AS week, count(*) AS predictions,
       count(*) FILTER (WHERE p.is_anomaly = 1) AS flagged,
       count(DISTINCT p.order_id) FILTER (WHERE p.is_anomaly = 1) AS flagged_orders
FROM predictions p LEFT JOIN (SELECT order_id, min(vendor) AS vendor FROM purchase_orders GROUP BY order_id) o
  ON p.order_id = o.order_id
GROUP BY ALL
