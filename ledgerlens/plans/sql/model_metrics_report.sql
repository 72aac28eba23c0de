-- The run summary with the latest run's global importance as a map.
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
  FROM m),
lv AS (SELECT risk_level, count(*) AS n FROM ev WHERE flag = 1 AND risk_level IS NOT NULL GROUP BY risk_level),
r AS (SELECT run_id, shap_values AS s FROM order_explanations WHERE shap_values IS NOT NULL),
imp AS (
  SELECT run_id, 'amount' AS feature, avg(abs(s[1])) AS importance FROM r GROUP BY run_id
  UNION ALL SELECT run_id, 'amount_to_category_ratio', avg(abs(s[2])) FROM r GROUP BY run_id
  UNION ALL SELECT run_id, 'vendor_frequency', avg(abs(s[3])) FROM r GROUP BY run_id
  UNION ALL SELECT run_id, 'vendor_is_rare', avg(abs(s[4])) FROM r GROUP BY run_id
  UNION ALL SELECT run_id, 'approval_lag_hours', avg(abs(s[5])) FROM r GROUP BY run_id
  UNION ALL SELECT run_id, 'approved_on_weekend', avg(abs(s[6])) FROM r GROUP BY run_id
  UNION ALL SELECT run_id, 'department_risk_score', avg(abs(s[7])) FROM r GROUP BY run_id
  UNION ALL SELECT run_id, 'dept_encoded', avg(abs(s[8])) FROM r GROUP BY run_id
  UNION ALL SELECT run_id, 'cat_encoded', avg(abs(s[9])) FROM r GROUP BY run_id)
SELECT round(p, 3) AS precision, round(r, 3) AS recall, round(f1, 3) AS f1, total AS total_orders,
       tp + fp AS total_flagged,
       (SELECT coalesce(map_from_entries(list(struct_pack(k := risk_level, v := n))), MAP {}) FROM lv) AS risk_breakdown,
       (SELECT coalesce(map_from_entries(list(struct_pack(k := feature, v := importance))), MAP {})
        FROM imp WHERE run_id = (SELECT max(run_id) FROM r)) AS shap_importance
FROM f
