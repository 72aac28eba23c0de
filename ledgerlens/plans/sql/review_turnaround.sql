-- First flags by week and level, and the time until the first valid verdict from then on.
WITH flags AS (
  SELECT order_id, timestamp AS flagged_at, risk_level FROM predictions WHERE is_anomaly = 1
  QUALIFY row_number() OVER (PARTITION BY order_id
                             ORDER BY timestamp, anomaly_score NULLS LAST, risk_level NULLS LAST) = 1),
answers AS (
  SELECT order_id, min(submitted_at) AS answered_at FROM flags JOIN feedback_requests USING (order_id)
  WHERE label IN ('true_fraud', 'false_positive') AND submitted_at >= flagged_at GROUP BY order_id)
SELECT CAST(date_trunc('week', flagged_at) AS DATE) AS week, risk_level, count(*) AS flagged_orders,
       count(answered_at) AS answered, count(*) - count(answered_at) AS waiting,
       median((epoch_us(answered_at) - epoch_us(flagged_at)) / 3.6e9) AS median_hours
FROM flags LEFT JOIN answers USING (order_id) GROUP BY ALL
