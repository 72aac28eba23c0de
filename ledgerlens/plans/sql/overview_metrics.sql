-- Order count, labelled anomalies, their percentage and logged predictions.
SELECT o.total_orders, o.anomalies,
       CASE WHEN o.total_orders = 0 THEN NULL ELSE round(100.0 * o.anomalies / o.total_orders, 1) END AS anomaly_pct,
       p.n AS predictions_logged
FROM (SELECT count(*) AS total_orders, CAST(coalesce(sum(is_anomaly), 0) AS BIGINT) AS anomalies
      FROM purchase_orders) o,
     (SELECT count(*) AS n FROM predictions) p
