-- Mean absolute attribution per run and feature, ranked within the run.
WITH r AS (SELECT run_id, shap_values AS s FROM order_explanations WHERE shap_values IS NOT NULL),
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
SELECT run_id, feature, importance,
       CAST(row_number() OVER (PARTITION BY run_id ORDER BY importance DESC, feature) AS INTEGER) AS rank
FROM imp
