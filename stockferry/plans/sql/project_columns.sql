SELECT id, bill_code FROM new_batch_entry
