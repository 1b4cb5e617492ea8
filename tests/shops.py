"""Build small shop datasets from hand-written rows. All people, books and payments are fake."""

import uuid
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

START_TIME = datetime(2024, 3, 4, tzinfo=UTC)

_TEXT = pa.string()
_INT = pa.int32()
_LONG = pa.int64()
_LOG_FIELDS = {
    "record_time": pa.timestamp("us", "UTC"),
    "log_partition": _INT,
    "log_offset": _LONG,
}
_BOOK_FIELDS = {"title": _TEXT, "authors": _TEXT, "categories": _TEXT, "price": _INT}
_CUSTOMER_FIELDS = dict.fromkeys(
    "first_name last_name email gender street house_number zip city country".split(),
    _TEXT,
)
_ORIGIN_FIELDS = {
    "db_name": _TEXT,
    "db_table": _TEXT,
    "binlog_file": _TEXT,
    "binlog_pos": _LONG,
}


def _change_log_fields(row_fields: dict) -> dict:
    row_images = {
        "before_row": pa.struct(row_fields),
        "after_row": pa.struct(row_fields),
    }
    return {
        "op": _TEXT,
        **row_images,
        "origin": pa.struct(_ORIGIN_FIELDS),
        "ts_ms": _LONG,
        **_LOG_FIELDS,
    }


TABLE_COLUMNS = {
    "interactions": {
        **dict.fromkeys(["record_key", "customer_email", "book_id"], _TEXT),
        **_BOOK_FIELDS,
        "event_type": _TEXT,
        **_LOG_FIELDS,
    },
    "purchases": {
        "purchase_id": _TEXT,
        "customer_id": _LONG,
        "book_ids": pa.list_(_TEXT),
        "packet": _TEXT,
        "total_amount": _INT,
        **_LOG_FIELDS,
    },
    "payments": {
        "transaction_id": _TEXT,
        "reference_number": _TEXT,
        "paid_ms": _LONG,
        "amount": _INT,
        **_LOG_FIELDS,
    },
    "shipments": {"packet": _TEXT, "status_ms": _LONG, "status": _TEXT, **_LOG_FIELDS},
    "inventory_books": {"book_id": _TEXT, **_BOOK_FIELDS},
    "crm_customers": {"customer_id": _LONG, **_CUSTOMER_FIELDS},
    "book_changes": {"book_id": _TEXT, **_change_log_fields(_BOOK_FIELDS)},
    "customer_changes": {"customer_id": _LONG, **_change_log_fields(_CUSTOMER_FIELDS)},
    "catalog_files": {"file_name": _TEXT, "body": _TEXT},
    "customer_files": {"file_name": _TEXT, "body": _TEXT},
    "raw_messages": {
        "topic": _TEXT,
        "record_key": _TEXT,
        "payload": _TEXT,
        **_LOG_FIELDS,
    },
    "purchase_frames": {"record_key": _TEXT, "payload": pa.binary(), **_LOG_FIELDS},
}


def append_input_files(data_dir: Path, **tables: list[dict]) -> str:
    """Append a Parquet file to each shop table (empty if omitted). Missing fields become null."""
    for table, columns in TABLE_COLUMNS.items():
        table_dir = data_dir / f"{table}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        file_name = f"{uuid.uuid4().hex}.parquet"
        arrow_table = pa.Table.from_pylist(tables.get(table, []), pa.schema(columns))
        pq.write_table(arrow_table, table_dir / f"_{file_name}")
        (table_dir / f"_{file_name}").rename(table_dir / file_name)
    return str(data_dir)


def at(ms: int) -> datetime:
    """Return the timestamp ``ms`` milliseconds after ``START_TIME``."""
    return START_TIME + timedelta(milliseconds=ms)


def log_record(ms: int, offset: int, partition: int = 0, **fields) -> dict:
    """Build a log record from ``fields`` plus a timestamp, partition and offset."""
    return {
        **fields,
        "record_time": at(ms),
        "log_partition": partition,
        "log_offset": offset,
    }


def purchase(
    ms: int, offset: int, purchase_id: str, total_amount: int = 100, **fields
) -> dict:
    defaults = {"purchase_id": purchase_id, "customer_id": 1, "book_ids": []}
    return log_record(ms, offset, total_amount=total_amount, **defaults | fields)


def payment(
    ms: int, offset: int, purchase_id: str, amount: int = 100, **fields
) -> dict:
    defaults = {
        "transaction_id": f"t{offset}",
        "reference_number": purchase_id,
        "paid_ms": 0,
    }
    return log_record(ms, offset, amount=amount, **defaults | fields)


def report(ms: int, offset: int, packet: str, status: str, **fields) -> dict:
    return log_record(
        ms, offset, packet=packet, status=status, **{"status_ms": ms} | fields
    )


def interaction(
    ms: int, offset: int, event_type: str, book_id: str = "b", **fields
) -> dict:
    defaults = {
        "record_key": f"e{offset}",
        "customer_email": "a@shop.test",
        "title": "",
        "price": 10,
    }
    return log_record(
        ms, offset, event_type=event_type, book_id=book_id, **defaults | fields
    )
