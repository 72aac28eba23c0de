-- Labelled anomalies per reason.
SELECT anomaly_reason, count(*) AS count FROM purchase_orders WHERE is_anomaly = 1 GROUP BY anomaly_reason
