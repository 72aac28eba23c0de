-- The 50 newest flagged predictions with their position.
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY timestamp DESC, order_id, anomaly_score) AS INTEGER) AS position,
         order_id, is_anomaly, anomaly_score, risk_level, timestamp
  FROM predictions WHERE is_anomaly = 1) r
WHERE position <= 50
