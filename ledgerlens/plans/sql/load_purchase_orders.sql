-- Orders whose text timestamps are null or valid, with the timestamps typed.
WITH typed AS (
  SELECT order_id, vendor, department, category, amount,
         CASE WHEN regexp_full_match(created_at, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
              THEN try_strptime(created_at, '%Y-%m-%d %H:%M:%S') END AS c_ts,
         CASE WHEN regexp_full_match(approved_at, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
              THEN try_strptime(approved_at, '%Y-%m-%d %H:%M:%S') END AS a_ts,
         created_at, approved_at, approver, approval_lag_hours, department_risk_score, is_anomaly, anomaly_reason
  FROM purchase_orders)
SELECT order_id, vendor, department, category, amount, c_ts AS created_at, a_ts AS approved_at, approver,
       approval_lag_hours, department_risk_score, is_anomaly, anomaly_reason
FROM typed
WHERE (created_at IS NULL OR c_ts IS NOT NULL) AND (approved_at IS NULL OR a_ts IS NOT NULL)
