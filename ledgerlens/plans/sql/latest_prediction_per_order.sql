-- Latest prediction per order and how often it was scored.
SELECT order_id, is_anomaly, anomaly_score, risk_level, timestamp, times_scored FROM (
  SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY timestamp DESC, anomaly_score ASC NULLS LAST,
                                                            is_anomaly, risk_level) AS rn,
         count(*) OVER (PARTITION BY order_id) AS times_scored
  FROM predictions) r
WHERE rn = 1
