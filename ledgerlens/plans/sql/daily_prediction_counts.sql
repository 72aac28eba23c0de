-- Rows, flagged rows and distinct orders per calendar day of the prediction log.
SELECT CAST(timestamp AS DATE) AS day, count(*) AS predictions,
       count(*) FILTER (WHERE is_anomaly = 1) AS flagged, count(DISTINCT order_id) AS orders
FROM predictions GROUP BY CAST(timestamp AS DATE)
