WITH seen AS (
    SELECT batch_code, s.id AS source_id, shipping_status_id, item_no,
           CASE WHEN s.shipped_date < DATE '2023-07-01' THEN TIMESTAMP '2023-07-01' ELSE $run_time END AS date_created
    FROM old_shipping s JOIN ($load_shipment_headers) ON batch_code = s.id || '__' || item_no
)
SELECT batch_code, row_number() OVER (ORDER BY date_created, source_id) AS id, shipping_status_id, date_created,
       (item_no IN (SELECT product_id FROM new_inventory))::BIGINT AS details
FROM seen
