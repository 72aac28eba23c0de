-- Every order with its vendor's row count and rarity.
SELECT p.order_id, p.vendor, c.n AS vendor_frequency, CAST(c.n < 5 AS INTEGER) AS vendor_is_rare
FROM purchase_orders p
LEFT JOIN (SELECT vendor, count(*) AS n FROM purchase_orders WHERE vendor IS NOT NULL GROUP BY vendor) c
  ON p.vendor = c.vendor
