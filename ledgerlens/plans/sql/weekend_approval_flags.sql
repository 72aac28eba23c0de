-- Strictly parsed approval time, weekday (Monday 0) and weekend flag of every order.
WITH t AS (
  SELECT order_id,
         CASE WHEN regexp_full_match(approved_at, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
              THEN try_strptime(approved_at, '%Y-%m-%d %H:%M:%S') END AS ts
  FROM purchase_orders)
SELECT order_id, ts AS approved_at, CAST(isodow(ts) - 1 AS INTEGER) AS approval_dow,
       CAST(isodow(ts) - 1 >= 5 AS INTEGER) AS approved_on_weekend
FROM t
