WITH categories AS (SELECT trim(item_no, $blanks) AS item, min(category) AS category FROM old_product GROUP BY 1),
months AS (
    SELECT category, date_trunc('month', shipped_date)::DATE AS month_start,
           count(*) FILTER (shipping_status = 'accepted') AS accepted,
           count(*) FILTER (shipping_status = 'pending') AS pending,
           count(*) FILTER (shipping_status = 'rejected') AS rejected,
           count(*) - accepted - pending - rejected AS other,
           coalesce(sum(selling_price::DECIMAL(19, 2) * quantity) FILTER (shipping_status = 'accepted'), 0) AS revenue
    FROM old_shipping LEFT JOIN categories ON item = trim(item_no, $blanks)
    WHERE shipped_date IS NOT NULL
    GROUP BY 1, 2
)
SELECT m.*, earlier.revenue AS revenue_year_before
FROM months m
LEFT JOIN months earlier
       ON earlier.category IS NOT DISTINCT FROM m.category AND earlier.month_start + INTERVAL 12 MONTH = m.month_start
