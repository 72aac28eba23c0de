-- Orders, labelled anomalies, weekend approvals and mean approval lag per exact non-null approver.
WITH t AS (
  SELECT approver, is_anomaly, approval_lag_hours,
         CASE WHEN regexp_full_match(approved_at, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
              THEN try_strptime(approved_at, '%Y-%m-%d %H:%M:%S') END AS ts
  FROM purchase_orders WHERE approver IS NOT NULL)
SELECT approver, count(*) AS orders, CAST(coalesce(sum(is_anomaly), 0) AS BIGINT) AS labelled_anomalies,
       CAST(coalesce(sum(is_anomaly), 0) AS DOUBLE) / count(*) AS anomaly_rate,
       count(*) FILTER (WHERE isodow(ts) - 1 >= 5) AS weekend_approvals,
       avg(approval_lag_hours) AS mean_approval_lag_hours
FROM t GROUP BY approver
