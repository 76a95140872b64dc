SELECT id, shipping_status,
       CASE shipping_status WHEN 'accepted' THEN '1' WHEN 'pending' THEN '2' WHEN 'rejected' THEN '3'
            ELSE shipping_status END AS recoded,
       CASE WHEN regexp_full_match(recoded, '[0-9]{1,18}') THEN recoded::BIGINT END AS shipping_status_id
FROM old_shipping
