-- Weekly histogram of logged anomaly scores by flag.
SELECT week, flagged, bin, bin / 100 AS bin_start, count(*) AS count,
       count(*) / sum(count(*)) OVER (PARTITION BY week) AS share
FROM (SELECT date_trunc('week', timestamp)::DATE AS week, coalesce(is_anomaly = 1, false) AS flagged,
             floor(100 * anomaly_score)::BIGINT AS bin
      FROM predictions WHERE anomaly_score IS NOT NULL AND isfinite(anomaly_score)) s
GROUP BY week, flagged, bin
