SELECT code AS product_id, (SELECT coalesce(max(id), 0) FROM new_inventory) + row_number() OVER (ORDER BY code) AS id,
       quantity, selling_price, area, '' AS comment, $audit
FROM ($group_sum) JOIN ($group_first) USING (code)
