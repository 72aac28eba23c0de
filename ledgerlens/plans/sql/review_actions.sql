-- Reviewer advice for every flagged prediction.
SELECT order_id, timestamp, anomaly_score, risk_level,
       CASE risk_level
         WHEN 'Critical' THEN 'Immediate review required. High probability of fraudulent activity.'
         WHEN 'High' THEN 'Elevated risk detected. Flag for senior auditor review.'
         WHEN 'Medium' THEN 'Moderate anomaly signals. Routine audit recommended.'
         WHEN 'Low' THEN 'Minor anomaly. Likely a false positive. Log and monitor.'
         ELSE '' END AS action
FROM predictions WHERE is_anomaly = 1
