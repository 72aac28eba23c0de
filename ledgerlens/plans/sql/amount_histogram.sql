-- Amounts in 60 shared equal-width bins over [min, max], per Normal/Anomaly label.
WITH a AS (SELECT amount, is_anomaly FROM purchase_orders WHERE amount IS NOT NULL),
b AS (SELECT min(amount) AS lo, max(amount) AS hi FROM a),
x AS (
  SELECT CASE WHEN b.hi = b.lo THEN 1
              ELSE CAST(least(floor(60.0 * (a.amount - b.lo) / (b.hi - b.lo)) + 1, 60) AS INTEGER) END AS bin,
         CASE WHEN a.is_anomaly = 1 THEN 'Anomaly' ELSE 'Normal' END AS label, b.lo, b.hi
  FROM a, b)
SELECT CAST(bin AS INTEGER) AS bin, label,
       lo + (bin - 1) * (hi - lo) / 60 AS bin_start,
       lo + bin * (hi - lo) / 60 AS bin_end,
       count(*) AS count
FROM x GROUP BY bin, label, lo, hi
