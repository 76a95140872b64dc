WITH accepted AS ($load_shipment_headers), shipments AS (
    SELECT id || '__' || item_no AS batch_code, item_no IN (SELECT product_id FROM new_inventory) AS stocked
    FROM old_shipping WHERE item_no IS NOT NULL
), earlier AS (
    SELECT h.*, s.stocked, a.shipping_status_id AS new_status, a.shipped_date AS new_date,
           (SELECT count(*) FROM prior_shipping_detail WHERE shipping_id = h.id) AS held,
           CASE WHEN s.batch_code IS NULL AND regexp_matches(h.batch_code, '^[0-9]+__') THEN 'deleted'
                WHEN a.id IS NOT NULL AND (new_status IS DISTINCT FROM h.shipping_status_id
                                           OR new_date IS DISTINCT FROM h.shipped_date) THEN 'updated'
                ELSE 'kept' END AS action
    FROM prior_shipping h
    LEFT JOIN shipments s ON s.batch_code = h.batch_code
    LEFT JOIN accepted a ON a.batch_code = h.batch_code
)
SELECT batch_code, id AS prior_id, action,
       if(action = 'updated', new_status, shipping_status_id) AS shipping_status_id,
       if(action = 'updated', new_date, shipped_date) AS shipped_date,
       version + (action = 'updated')::INT AS version,
       if(action = 'updated', $run_time, last_updated) AS last_updated,
       CASE WHEN action = 'deleted' THEN 0
            WHEN stocked AND sum(held) OVER code = 0 AND id = min(id) OVER code THEN 1
            ELSE held END AS details
FROM earlier WINDOW code AS (PARTITION BY batch_code)
UNION ALL
SELECT batch_code, NULL, 'inserted', shipping_status_id, shipped_date, version, last_updated, stocked::BIGINT
FROM accepted JOIN shipments USING (batch_code) ANTI JOIN prior_shipping USING (batch_code)
