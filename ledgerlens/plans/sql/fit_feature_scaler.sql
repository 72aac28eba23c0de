-- Mean and population deviation (1 when zero) of each feature over complete training rows.
WITH cm AS (SELECT category, avg(amount) AS m FROM purchase_orders WHERE category IS NOT NULL GROUP BY category),
vf AS (SELECT vendor, count(*) AS n FROM purchase_orders WHERE vendor IS NOT NULL GROUP BY vendor),
voc AS (
  SELECT column_name, value, CAST(row_number() OVER (PARTITION BY column_name ORDER BY value) - 1 AS INTEGER) AS code
  FROM (SELECT DISTINCT 'department' AS column_name, department AS value FROM purchase_orders WHERE department IS NOT NULL
        UNION
        SELECT DISTINCT 'category' AS column_name, category AS value FROM purchase_orders WHERE category IS NOT NULL) v),
tf AS (
  SELECT po.order_id, po.amount, po.amount / nullif(cm.m, 0) AS amount_to_category_ratio,
         vf.n AS vendor_frequency, CAST(vf.n < 5 AS INTEGER) AS vendor_is_rare, po.approval_lag_hours,
         CAST(isodow(CASE WHEN regexp_full_match(po.approved_at,
                                                 '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                          THEN try_strptime(po.approved_at, '%Y-%m-%d %H:%M:%S') END) - 1 >= 5 AS INTEGER)
           AS approved_on_weekend,
         po.department_risk_score, d.code AS dept_encoded, c.code AS cat_encoded, po.is_anomaly
  FROM purchase_orders po
  LEFT JOIN cm ON po.category = cm.category
  LEFT JOIN vf ON po.vendor = vf.vendor
  LEFT JOIN voc d ON d.column_name = 'department' AND d.value = po.department
  LEFT JOIN voc c ON c.column_name = 'category' AND c.value = po.category),
fitted AS (
  SELECT * FROM tf WHERE amount IS NOT NULL AND amount_to_category_ratio IS NOT NULL AND vendor_frequency IS NOT NULL
    AND vendor_is_rare IS NOT NULL AND approval_lag_hours IS NOT NULL AND approved_on_weekend IS NOT NULL
    AND department_risk_score IS NOT NULL AND dept_encoded IS NOT NULL AND cat_encoded IS NOT NULL),
st AS (
  SELECT count(*) AS n,
    avg(amount) AS m0, stddev_pop(amount) AS s0, avg(amount_to_category_ratio) AS m1, stddev_pop(amount_to_category_ratio) AS s1,
    avg(vendor_frequency) AS m2, stddev_pop(vendor_frequency) AS s2, avg(vendor_is_rare) AS m3, stddev_pop(vendor_is_rare) AS s3,
    avg(approval_lag_hours) AS m4, stddev_pop(approval_lag_hours) AS s4, avg(approved_on_weekend) AS m5,
    stddev_pop(approved_on_weekend) AS s5, avg(department_risk_score) AS m6, stddev_pop(department_risk_score) AS s6,
    avg(dept_encoded) AS m7, stddev_pop(dept_encoded) AS s7, avg(cat_encoded) AS m8, stddev_pop(cat_encoded) AS s8
  FROM fitted),
sc AS (
  SELECT n, m0, CASE WHEN s0 = 0 THEN 1.0 ELSE s0 END AS s0, m1, CASE WHEN s1 = 0 THEN 1.0 ELSE s1 END AS s1,
         m2, CASE WHEN s2 = 0 THEN 1.0 ELSE s2 END AS s2, m3, CASE WHEN s3 = 0 THEN 1.0 ELSE s3 END AS s3,
         m4, CASE WHEN s4 = 0 THEN 1.0 ELSE s4 END AS s4, m5, CASE WHEN s5 = 0 THEN 1.0 ELSE s5 END AS s5,
         m6, CASE WHEN s6 = 0 THEN 1.0 ELSE s6 END AS s6, m7, CASE WHEN s7 = 0 THEN 1.0 ELSE s7 END AS s7,
         m8, CASE WHEN s8 = 0 THEN 1.0 ELSE s8 END AS s8
  FROM st)
SELECT 'amount' AS feature, 0 AS position, m0 AS mean, s0 AS scale, n AS rows FROM sc
UNION ALL SELECT 'amount_to_category_ratio', 1, m1, s1, n FROM sc
UNION ALL SELECT 'vendor_frequency', 2, m2, s2, n FROM sc
UNION ALL SELECT 'vendor_is_rare', 3, m3, s3, n FROM sc
UNION ALL SELECT 'approval_lag_hours', 4, m4, s4, n FROM sc
UNION ALL SELECT 'approved_on_weekend', 5, m5, s5, n FROM sc
UNION ALL SELECT 'department_risk_score', 6, m6, s6, n FROM sc
UNION ALL SELECT 'dept_encoded', 7, m7, s7, n FROM sc
UNION ALL SELECT 'cat_encoded', 8, m8, s8, n FROM sc
