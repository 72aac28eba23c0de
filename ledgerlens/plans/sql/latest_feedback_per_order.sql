-- Current verdict per order and the number of valid verdicts.
WITH valid AS (
  SELECT order_id, label, coalesce(reviewer_note, '') AS reviewer_note, submitted_at AS timestamp
  FROM feedback_requests WHERE order_id IS NOT NULL AND label IN ('true_fraud', 'false_positive'))
SELECT order_id, label, reviewer_note, timestamp, verdicts FROM (
  SELECT *, row_number() OVER (PARTITION BY order_id
                               ORDER BY timestamp DESC, (label = 'true_fraud') DESC, reviewer_note) AS rn,
         count(*) OVER (PARTITION BY order_id) AS verdicts
  FROM valid) r
WHERE rn = 1
