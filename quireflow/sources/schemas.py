"""Explicit schemas for the shop's input tables. Schema inference is never used.

Monetary amounts are integer cents and ``*_ms`` columns are epoch milliseconds. Every log schema
ends with the producer-assigned timestamp and the partition and offset that identify the record.
"""

POSITION_COLUMNS = ("log_partition", "log_offset")

# The two total orderings of a log's records: by event time and by arrival.
TIME_ORDER = ("record_time", "log_partition", "log_offset")
ARRIVAL_ORDER = ("log_offset", "log_partition")

LOG_SCHEMA = "record_time timestamp, log_partition int, log_offset bigint"
BOOK_SCHEMA = "title string, authors string, categories string, price int"
CUSTOMER_SCHEMA = (
    "first_name string, last_name string, email string, gender string, street string, "
    "house_number string, zip string, city string, country string"
)
PURCHASE_SCHEMA = (
    "purchase_id string, customer_id bigint, book_ids array<string>, packet string, "
    "total_amount int"
)
ORIGIN_SCHEMA = "db_name string, db_table string, binlog_file string, binlog_pos bigint"
RAW_FILE_SCHEMA = "file_name string, body string"


def _change_log_schema(key_schema: str, row_schema: str) -> str:
    return (
        f"{key_schema}, op string, before_row struct<{row_schema}>, after_row struct<{row_schema}>, "
        f"origin struct<{ORIGIN_SCHEMA}>, ts_ms bigint, {LOG_SCHEMA}"
    )


TABLE_SCHEMAS = {
    "interactions": (
        "record_key string, customer_email string, book_id string, "
        f"{BOOK_SCHEMA}, event_type string, {LOG_SCHEMA}"
    ),
    "purchases": f"{PURCHASE_SCHEMA}, {LOG_SCHEMA}",
    "payments": (
        f"transaction_id string, reference_number string, paid_ms bigint, amount int, {LOG_SCHEMA}"
    ),
    "shipments": f"packet string, status_ms bigint, status string, {LOG_SCHEMA}",
    "inventory_books": f"book_id string, {BOOK_SCHEMA}",
    "crm_customers": f"customer_id bigint, {CUSTOMER_SCHEMA}",
    "book_changes": _change_log_schema("book_id string", BOOK_SCHEMA),
    "customer_changes": _change_log_schema("customer_id bigint", CUSTOMER_SCHEMA),
    "catalog_files": RAW_FILE_SCHEMA,
    "customer_files": RAW_FILE_SCHEMA,
    "raw_messages": f"topic string, record_key string, payload string, {LOG_SCHEMA}",
    "purchase_frames": f"record_key string, payload binary, {LOG_SCHEMA}",
}
