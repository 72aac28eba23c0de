-- Mean of each serving feature per week against the fitted scaler.
WITH served AS ({request_features}),
fitted AS ({fit_feature_scaler}),
long AS (
  UNPIVOT (
    SELECT CAST(date_trunc('week', r.received_at) AS DATE) AS week, count(*) AS requests,
           avg(CAST(COLUMNS(s.* EXCLUDE (request_id, order_id)) AS DOUBLE))
    FROM served s JOIN order_requests r ON s.request_id = r.request_id GROUP BY ALL)
  ON COLUMNS(* EXCLUDE (week, requests)) INTO NAME feature VALUE serving_mean)
SELECT week, long.feature, requests, serving_mean, mean AS training_mean, (serving_mean - mean) / scale AS shift
FROM long LEFT JOIN fitted ON long.feature = fitted.feature
