SELECT * FROM old_product_entry e ANTI JOIN new_batch_entry ON bill_code = e.id || '__' || product
