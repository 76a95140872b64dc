SELECT (SELECT coalesce(max(id), 0) FROM new_party WHERE kind = 'client')
           + row_number() OVER (ORDER BY client_name, address NULLS FIRST, client_desc NULLS FIRST) AS id,
       trim(client_name, $blanks) AS name, trim(address, $blanks) AS billing_address,
       true AS billing_address_same_as_shipping_address, '' AS country, trim(client_desc, $blanks) AS description,
       NULL::VARCHAR AS shipping_address, $audit
FROM old_client
WHERE client_name IS NOT NULL
  AND trim(client_name, $blanks) NOT IN (SELECT trim(name, $blanks) FROM new_party WHERE kind = 'client')
