-- Risk level counts and shares on the page of the 200 newest flagged predictions.
WITH page AS (
  SELECT * FROM (
    SELECT risk_level, row_number() OVER (ORDER BY timestamp DESC, order_id, anomaly_score) AS position
    FROM predictions WHERE is_anomaly = 1) r
  WHERE position <= 200)
SELECT risk_level, count(*) AS count, count(*) / (SELECT CAST(count(*) AS DOUBLE) FROM page) AS share
FROM page GROUP BY risk_level
