-- The 100 most anomalous currently flagged orders with the reasons of their latest run.
WITH names AS (SELECT ['amount', 'amount_to_category_ratio', 'vendor_frequency', 'vendor_is_rare',
                         'approval_lag_hours', 'approved_on_weekend', 'department_risk_score', 'dept_encoded',
                         'cat_encoded'] AS n),
latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY timestamp DESC, anomaly_score ASC NULLS LAST,
                                                              is_anomaly, risk_level) AS rn
    FROM predictions) r
  WHERE rn = 1),
top AS (
  SELECT * FROM (
    SELECT order_id, anomaly_score, risk_level,
           CAST(row_number() OVER (ORDER BY anomaly_score NULLS LAST, order_id) AS INTEGER) AS rank
    FROM latest WHERE is_anomaly = 1) x
  WHERE rank <= 100),
ex AS (
  SELECT order_id, run_id, shap_values AS s FROM (
    SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY run_id DESC) AS k
    FROM order_explanations WHERE shap_values IS NOT NULL AND order_id IN (SELECT order_id FROM top)) y
  WHERE k = 1),
u AS (SELECT order_id, run_id, s, unnest(range(1, 10)) AS pos FROM ex),
ranked AS (SELECT order_id, pos, s[pos] AS v,
                  row_number() OVER (PARTITION BY order_id ORDER BY abs(s[pos]) DESC, pos DESC) AS rn
           FROM u),
t AS (SELECT order_id,
             list(struct_pack(feature := (SELECT n FROM names)[pos], contribution := round(v, 4),
                              direction := CASE WHEN v > 0 THEN 'increases anomaly score'
                                                ELSE 'decreases anomaly score' END) ORDER BY rn) AS reasons
      FROM ranked WHERE rn <= 3 GROUP BY order_id)
SELECT top.rank, top.order_id, top.anomaly_score, top.risk_level, ex.run_id, t.reasons
FROM top LEFT JOIN ex ON top.order_id = ex.order_id LEFT JOIN t ON top.order_id = t.order_id
