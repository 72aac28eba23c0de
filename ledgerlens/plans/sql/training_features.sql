-- The nine training features of every order.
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
  LEFT JOIN voc c ON c.column_name = 'category' AND c.value = po.category)
SELECT order_id, amount, amount_to_category_ratio, vendor_frequency, vendor_is_rare, approval_lag_hours,
       approved_on_weekend, department_risk_score, dept_encoded, cat_encoded, is_anomaly
FROM tf
