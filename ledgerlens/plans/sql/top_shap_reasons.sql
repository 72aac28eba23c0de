-- The three strongest reasons of every stored explanation.
WITH names AS (SELECT ['amount', 'amount_to_category_ratio', 'vendor_frequency', 'vendor_is_rare',
                         'approval_lag_hours', 'approved_on_weekend', 'department_risk_score', 'dept_encoded',
                         'cat_encoded'] AS n),
u AS (SELECT run_id, order_id, shap_values AS s, unnest(range(1, 10)) AS pos
      FROM order_explanations WHERE shap_values IS NOT NULL),
ranked AS (SELECT run_id, order_id, pos, s[pos] AS v,
                  row_number() OVER (PARTITION BY run_id, order_id ORDER BY abs(s[pos]) DESC, pos DESC) AS rn
           FROM u),
t AS (SELECT run_id, order_id,
             list(struct_pack(feature := (SELECT n FROM names)[pos], contribution := round(v, 4),
                              direction := CASE WHEN v > 0 THEN 'increases anomaly score'
                                                ELSE 'decreases anomaly score' END) ORDER BY rn) AS reasons
      FROM ranked WHERE rn <= 3 GROUP BY run_id, order_id)
SELECT e.run_id, e.order_id, t.reasons
FROM order_explanations e LEFT JOIN t ON e.run_id = t.run_id AND e.order_id = t.order_id
