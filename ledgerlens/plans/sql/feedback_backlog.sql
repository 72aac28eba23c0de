-- Verdicts in the feedback log awaiting retraining.
WITH valid AS (
  SELECT order_id, label, coalesce(reviewer_note, '') AS reviewer_note, submitted_at AS timestamp
  FROM feedback_requests WHERE order_id IS NOT NULL AND label IN ('true_fraud', 'false_positive'))
SELECT 'retraining scheduled' AS status, count(*) AS feedback_count FROM valid
