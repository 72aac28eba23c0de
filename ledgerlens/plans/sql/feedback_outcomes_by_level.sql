-- Reviewed, confirmed, dismissed and unreviewed currently flagged orders per risk level.
WITH valid AS (
  SELECT order_id, label, coalesce(reviewer_note, '') AS reviewer_note, submitted_at AS timestamp
  FROM feedback_requests WHERE order_id IS NOT NULL AND label IN ('true_fraud', 'false_positive')), latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY timestamp DESC, anomaly_score ASC NULLS LAST,
                                                              is_anomaly, risk_level) AS rn
    FROM predictions) r
  WHERE rn = 1),
verdict AS (
  SELECT order_id, label FROM (
    SELECT *, row_number() OVER (PARTITION BY order_id
                                 ORDER BY timestamp DESC, (label = 'true_fraud') DESC, reviewer_note) AS rn
    FROM valid) r
  WHERE rn = 1),
j AS (SELECT l.risk_level, v.label FROM latest l LEFT JOIN verdict v ON l.order_id = v.order_id
      WHERE l.is_anomaly = 1)
SELECT risk_level, count(*) AS flagged_orders, count(label) AS reviewed,
       count(*) FILTER (WHERE label = 'true_fraud') AS true_fraud,
       count(*) FILTER (WHERE label = 'false_positive') AS false_positive,
       count(*) - count(label) AS unreviewed,
       CASE WHEN count(label) = 0 THEN NULL
            ELSE CAST(count(*) FILTER (WHERE label = 'true_fraud') AS DOUBLE) / count(label) END AS confirmed_rate
FROM j GROUP BY risk_level
