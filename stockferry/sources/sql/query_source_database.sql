SELECT shipping_status, count(*) AS shipments, count(DISTINCT item_no) AS items,
       sum(quantity)::DECIMAL(28, 3) AS quantity, min(shipped_date) AS first_date, max(shipped_date) AS last_date
FROM old_shipping
GROUP BY shipping_status
