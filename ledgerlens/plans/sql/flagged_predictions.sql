-- Flagged predictions at risk level High.
SELECT order_id, is_anomaly, anomaly_score, risk_level, timestamp
FROM predictions WHERE is_anomaly = 1 AND risk_level = 'High'
