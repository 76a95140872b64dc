SELECT id, last_updated, $run_time AS run_time, date_sub('second', last_updated, $run_time) AS age_seconds
FROM new_inventory
