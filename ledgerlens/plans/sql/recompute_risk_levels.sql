-- Flag and level recomputed from each logged score, compared with the logged values.
WITH r AS (
  SELECT order_id, timestamp, anomaly_score, is_anomaly, risk_level,
         CASE WHEN anomaly_score IS NULL THEN NULL WHEN anomaly_score < 0 THEN 1 ELSE 0 END AS flag,
         CASE WHEN anomaly_score IS NULL THEN NULL
              WHEN anomaly_score < -0.15 THEN 'Critical' WHEN anomaly_score < -0.10 THEN 'High'
              WHEN anomaly_score < -0.05 THEN 'Medium' ELSE 'Low' END AS level
  FROM predictions)
SELECT order_id, timestamp, anomaly_score, CAST(flag AS INTEGER) AS flag, level,
       (flag IS NOT DISTINCT FROM is_anomaly) AND (level IS NOT DISTINCT FROM risk_level) AS matches
FROM r
