-- Every state of every customer. A snapshot row has no time or position; a null image is a delete.
SELECT customer_id, after_row AS image, record_time, log_partition, log_offset FROM customer_changes
UNION ALL
SELECT customer_id,
       struct_pack(first_name, last_name, email, gender, street, house_number, zip, city, country),
       NULL, NULL, NULL
FROM crm_customers
