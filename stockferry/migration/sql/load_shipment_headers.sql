WITH recoded AS (
    SELECT *, CASE WHEN shipping_status = 'accepted' THEN 1
                   WHEN shipping_status = 'pending' THEN 2
                   WHEN shipping_status = 'rejected' THEN 3
                   WHEN regexp_full_match(shipping_status, '[0-9]{1,18}') THEN shipping_status::BIGINT END AS status
    FROM old_shipping
)
SELECT s.id || '__' || item_no AS batch_code, row_number() OVER (ORDER BY s.id) AS id,
       shipped_date AS estimated_delivery_date, false AS is_in_progress, '' AS remarks, shipped_date,
       status AS shipping_status_id, 1::BIGINT AS store_id, $audit
FROM recoded s
WHERE item_no IS NOT NULL AND status IS NOT NULL
