SELECT * FROM delivery_pairs
