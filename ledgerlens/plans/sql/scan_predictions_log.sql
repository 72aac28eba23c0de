-- The prediction log as it is.
SELECT order_id, is_anomaly, anomaly_score, risk_level, timestamp FROM predictions
