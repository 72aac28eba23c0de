-- Precision and recall of each order's latest score at every distinct score.
WITH latest AS (
  SELECT order_id, anomaly_score,
         row_number() OVER (PARTITION BY order_id ORDER BY timestamp DESC, anomaly_score ASC NULLS LAST,
                                                           is_anomaly, risk_level) AS rn
  FROM predictions),
labels AS (SELECT order_id, max(is_anomaly) AS label FROM purchase_orders GROUP BY order_id),
judged AS (
  SELECT anomaly_score AS threshold, label FROM latest JOIN labels ON latest.order_id = labels.order_id
  WHERE rn = 1 AND anomaly_score IS NOT NULL),
cuts AS (SELECT threshold, count(*) AS n, sum(label) AS t FROM judged GROUP BY threshold),
curve AS (
  SELECT threshold, CAST(sum(n) OVER (ORDER BY threshold) AS BIGINT) AS flagged,
         CAST(sum(t) OVER (ORDER BY threshold) AS BIGINT) AS tp,
         (SELECT count(*) FROM judged) AS everyone, (SELECT CAST(sum(label) AS BIGINT) FROM judged) AS labelled
  FROM cuts)
SELECT threshold, flagged, flagged / everyone AS flagged_share, tp, tp / flagged AS precision,
       tp / nullif(labelled, 0) AS recall, 2 * tp / (flagged + labelled) AS f1
FROM curve
