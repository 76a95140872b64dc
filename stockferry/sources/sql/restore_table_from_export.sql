SELECT nullif(item_no, '') AS item_no, nullif(name, '') AS name, nullif(description, '') AS description,
       nullif(image_url, '') AS image_url, unit, category
FROM old_product
