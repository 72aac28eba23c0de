-- The log after appending every prediction once, with its day partition.
SELECT order_id, is_anomaly, anomaly_score, risk_level, timestamp, CAST(timestamp AS DATE) AS day FROM predictions
