-- The 5% quantile of logged scores, linearly interpolated, and the number of scores.
SELECT quantile_cont(anomaly_score, 0.05) AS offset, count(anomaly_score) AS rows FROM predictions
