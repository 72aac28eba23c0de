-- Currently flagged orders without a valid verdict, most anomalous first.
WITH valid AS (
  SELECT order_id, label, coalesce(reviewer_note, '') AS reviewer_note, submitted_at AS timestamp
  FROM feedback_requests WHERE order_id IS NOT NULL AND label IN ('true_fraud', 'false_positive')), latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY timestamp DESC, anomaly_score ASC NULLS LAST,
                                                              is_anomaly, risk_level) AS rn
    FROM predictions) r
  WHERE rn = 1)
SELECT row_number() OVER (ORDER BY anomaly_score NULLS LAST, order_id) AS position,
       order_id, anomaly_score, risk_level, timestamp
FROM latest
WHERE is_anomaly = 1 AND order_id NOT IN (SELECT order_id FROM valid)
