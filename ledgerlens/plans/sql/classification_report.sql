-- Per-class metrics with accuracy and macro and weighted averages.
WITH labels AS (
  SELECT order_id, max(is_anomaly) AS label FROM purchase_orders WHERE is_anomaly IS NOT NULL GROUP BY order_id),
latest AS (
  SELECT order_id, is_anomaly AS flag, risk_level FROM (
    SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY timestamp DESC, anomaly_score ASC NULLS LAST,
                                                              is_anomaly, risk_level) AS rn
    FROM predictions) r
  WHERE rn = 1),
ev AS (SELECT l.order_id, l.label, p.flag, p.risk_level FROM labels l JOIN latest p ON l.order_id = p.order_id
       WHERE p.flag IS NOT NULL),
c AS (
  SELECT count(*) FILTER (WHERE label = 1 AND flag = 1) AS tp, count(*) FILTER (WHERE label = 0 AND flag = 1) AS fp,
         count(*) FILTER (WHERE label = 1 AND flag = 0) AS fn, count(*) FILTER (WHERE label = 0 AND flag = 0) AS tn
  FROM ev),
m AS (
  SELECT *, CASE WHEN tp + fp = 0 THEN 0.0 ELSE CAST(tp AS DOUBLE) / (tp + fp) END AS p,
            CASE WHEN tp + fn = 0 THEN 0.0 ELSE CAST(tp AS DOUBLE) / (tp + fn) END AS r,
            CASE WHEN tn + fn = 0 THEN 0.0 ELSE CAST(tn AS DOUBLE) / (tn + fn) END AS pn,
            CASE WHEN tn + fp = 0 THEN 0.0 ELSE CAST(tn AS DOUBLE) / (tn + fp) END AS rn_
  FROM c),
f AS (
  SELECT *, CASE WHEN p + r = 0 THEN 0.0 ELSE 2 * p * r / (p + r) END AS f1,
            CASE WHEN pn + rn_ = 0 THEN 0.0 ELSE 2 * pn * rn_ / (pn + rn_) END AS f1n,
            tp + fp + fn + tn AS total
  FROM m)
SELECT 'Normal' AS class, pn AS precision, rn_ AS recall, f1n AS f1, tn + fp AS support FROM f
UNION ALL SELECT 'Anomaly', p, r, f1, tp + fn FROM f
UNION ALL SELECT 'accuracy', CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE),
                 CASE WHEN total = 0 THEN NULL ELSE CAST(tp + tn AS DOUBLE) / total END, total FROM f
UNION ALL SELECT 'macro avg', (p + pn) / 2, (r + rn_) / 2, (f1 + f1n) / 2, total FROM f
UNION ALL SELECT 'weighted avg',
                 CASE WHEN total = 0 THEN NULL ELSE (p * (tp + fn) + pn * (tn + fp)) / CAST(total AS DOUBLE) END,
                 CASE WHEN total = 0 THEN NULL ELSE (r * (tp + fn) + rn_ * (tn + fp)) / CAST(total AS DOUBLE) END,
                 CASE WHEN total = 0 THEN NULL ELSE (f1 * (tp + fn) + f1n * (tn + fp)) / CAST(total AS DOUBLE) END,
                 total FROM f
