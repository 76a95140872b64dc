SELECT trim(product_id, $blanks) AS product_id, min(id) AS id, count(*) AS merged_rows,
       coalesce(sum(quantity), 0) AS quantity,
       coalesce(first(selling_price ORDER BY last_updated DESC, id DESC) FILTER (selling_price > 0), 0)
           AS selling_price,
       arg_min(area, id) AS area
FROM new_inventory
GROUP BY 1
