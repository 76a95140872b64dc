SELECT * EXCLUDE (kind) FROM new_party WHERE kind = 'producer'
