SELECT * EXCLUDE (changed_at) FROM delivery_pairs
