-- The feedback log: valid verdicts with a null note as empty text.
WITH valid AS (
  SELECT order_id, label, coalesce(reviewer_note, '') AS reviewer_note, submitted_at AS timestamp
  FROM feedback_requests WHERE order_id IS NOT NULL AND label IN ('true_fraud', 'false_positive'))
SELECT order_id, label, reviewer_note, timestamp FROM valid
