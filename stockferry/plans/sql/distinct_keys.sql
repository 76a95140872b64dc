SELECT DISTINCT bill_code FROM new_batch_entry
