-- Orders, labelled anomalies, rate and rarity per exact non-null vendor.
SELECT vendor, count(*) AS orders, CAST(coalesce(sum(is_anomaly), 0) AS BIGINT) AS labelled_anomalies,
       CAST(coalesce(sum(is_anomaly), 0) AS DOUBLE) / count(*) AS anomaly_rate,
       CAST(count(*) < 5 AS INTEGER) AS vendor_is_rare
FROM purchase_orders WHERE vendor IS NOT NULL GROUP BY vendor
