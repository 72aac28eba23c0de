-- Flagged predictions per risk level.
SELECT risk_level, count(*) AS count FROM predictions WHERE is_anomaly = 1 GROUP BY risk_level
