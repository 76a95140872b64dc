WITH days AS (
    SELECT trim(item_no, $blanks) AS item_no, shipped_date, sum(quantity)::DECIMAL(28, 3) AS shipped
    FROM old_shipping
    WHERE shipping_status = 'accepted' AND quantity IS NOT NULL
    GROUP BY ALL
)
SELECT d.item_no, d.shipped_date, d.shipped,
       sum(e.shipped) FILTER (d.shipped_date - e.shipped_date < 30) AS shipped_30_days,
       received - sum(e.shipped) AS balance
FROM days d
JOIN days e ON e.item_no = d.item_no AND e.shipped_date <= d.shipped_date
JOIN ($stock_balance) b ON b.item_no = d.item_no
GROUP BY d.item_no, d.shipped_date, d.shipped, received
