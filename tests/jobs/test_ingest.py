"""Tests for ingestion jobs and decoders. Malformed files, messages and frames are synthetic."""

import json
from collections import Counter

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from quireflow.plans.ingest import files, messages, quality
from quireflow.sources.avro_frames import decode_records
from quireflow.sources.json_records import MAX_TEXT_BYTES, stream_json_files
from quireflow.sources.shop import Shop
from tests.compare import STATEMENTS, to_multiset, query_duckdb
from tests.shops import append_input_files, log_record, purchase

HEADER = b"\0\0\0\0\x15"
FIELDS = ("purchase_id", "customer_id", "book_ids", "packet", "total_amount")


def read(bodies: list[bytes]) -> list[dict]:
    return decode_records(
        pa.array(bodies, pa.binary()), messages.PURCHASE_FRAME.fields
    ).to_pylist()


def number(value: int) -> bytes:
    zigzag = 2 * value if value >= 0 else -2 * value - 1
    encoded = b""
    while zigzag > 127:
        zigzag, low_bits = divmod(zigzag, 128)
        encoded += bytes([128 + low_bits])
    return encoded + bytes([zigzag])


def text(value: str) -> bytes:
    return number(len(value.encode())) + value.encode()


def make_frame(
    purchase_id: str, customer_id: int, blocks: list, packet: str | None, amount: int
) -> bytes:
    """Encode a purchase as an Avro frame, with the optional byte size on every second block."""
    books = b""
    for index, block in enumerate(blocks):
        items = b"".join(map(text, block))
        books += (
            number(-len(block)) + number(len(items))
            if index % 2
            else number(len(block))
        )
        books += items
    packet_union = number(0) if packet is None else number(1) + text(packet)
    return (
        HEADER
        + text(purchase_id)
        + number(customer_id)
        + books
        + b"\0"
        + packet_union
        + number(amount)
    )


@settings(database=None, deadline=None)
@given(
    st.text(),
    st.integers(-(2**63), 2**63 - 1),
    st.lists(st.lists(st.text(), min_size=1)),
    st.none() | st.text(),
    st.integers(-(2**31), 2**31 - 1),
)
def test_frame_round_trips_and_truncated_frames_are_rejected(
    key, customer_id, blocks, packet, amount
):
    body = make_frame(key, customer_id, blocks, packet, amount).removeprefix(HEADER)
    *truncated, complete = read([body[:end] for end in range(len(body) + 1)])
    books = [book.encode() for block in blocks for book in block]
    values = (
        key.encode(),
        customer_id,
        books,
        None if packet is None else packet.encode(),
        amount,
    )
    assert complete == dict(zip(FIELDS, values), reason=None)
    assert all(record["reason"] for record in truncated)


@settings(database=None, deadline=None, max_examples=200)
@given(st.lists(st.binary(), min_size=10))
def test_random_payloads_do_not_crash_decoder_or_corrupt_adjacent_records(payloads):
    valid_body = make_frame("p", 1, [["a"]], None, 2).removeprefix(HEADER)
    records = read([body for payload in payloads for body in (payload, valid_body)])
    assert records[1::2] == read([valid_body]) * len(payloads)


def test_malformed_frames_are_quarantined_with_reason(spark, tmp_path):
    valid_frame = make_frame("p", -5, [["a", "é"], ["a"]], "", 7)
    malformed = {
        b"": "cut short",
        valid_frame[:-1]: "cut short",
        HEADER + number(2**62): "cut short",
        valid_frame + b"\0": "bytes left over",
        b"\1" + valid_frame[1:]: "unknown first byte",
        b"\0\0\0\1\x15" + valid_frame[5:]: "unknown schema id",
        HEADER + number(-1): "negative length",
        HEADER + number(1) + b"\xff": "text is not UTF-8",
        HEADER + text("p") + number(1) + b"\0" + number(2): "unknown union branch",
        make_frame("p", 1, [], None, 2**31): "number out of range",
    }
    rows = [
        log_record(0, offset, record_key="k", payload=payload)
        for offset, payload in enumerate([valid_frame, None, *malformed])
    ]
    data_dir = append_input_files(tmp_path / "shop", purchase_frames=rows + rows)
    home = tmp_path / "home"
    result = messages.purchase_frames_decode(spark, data_dir, str(home))

    null_fields = (None,) * 5
    assert to_multiset(result.select("outcome", *FIELDS)) == {
        ("ok", "p", -5, ("a", "é", "a"), "", 7): 1,
        ("tombstone", *null_fields): 1,
        ("invalid", *null_fields): len(malformed),
    }
    quarantine = spark.read.parquet(f"{home}/quarantine/batch-*").select(
        "payload", "reason"
    )
    assert to_multiset(quarantine) == Counter(malformed.items())


def test_single_block_sample_frames_round_trip(spark, sample_data):
    data_dir = str(sample_data / "sf0.01")
    frames = Shop(spark, data_dir).read("purchase_frames").distinct()
    decoded = messages.purchase_frames_decode(spark, data_dir)
    rows = decoded.join(frames, ["log_partition", "log_offset", "record_key"]).collect()
    valid_rows = [row for row in rows if row.outcome == "ok"]
    assert len(rows) == frames.count() and len(valid_rows) > 0.9 * len(rows)
    for row in valid_rows:
        key, customer_id, books, packet, amount = (row[name] for name in FIELDS)
        assert key == row.record_key
        if row.payload.startswith(
            HEADER + text(key) + number(customer_id) + number(len(books))
        ):
            assert row.payload == make_frame(
                key, customer_id, [books] if books else [], packet, amount
            )


def test_published_frames_match_reference_encoder(spark, tmp_path):
    valid_purchases = [
        ("", 0, [], None, 0),
        ("📚" * 5000, -(2**63), ["", "é"] * 70, "", -(2**31)),
        ("p", 2**63 - 1, ["b"], "k", 2**31 - 1),
        *[
            ("p", sign * 2**power, ["b"], None, 64)
            for power in range(63)
            for sign in (1, -1)
        ],
    ]
    rows = [
        purchase(
            0,
            offset,
            key,
            amount,
            customer_id=customer_id,
            book_ids=books,
            packet=packet,
        )
        for offset, (key, customer_id, books, packet, amount) in enumerate(
            [*valid_purchases, ("x", 1, [None], "", 1)]
        )
    ]
    job = messages.frame_log(
        Shop(spark, append_input_files(tmp_path, purchases=rows)).stream("purchases")
    )
    assert to_multiset(job.catch_up().result().select("payload")) == Counter(
        (make_frame(key, customer_id, [books] if books else [], packet, amount),)
        for key, customer_id, books, packet, amount in valid_purchases
    )
    assert [row.purchase_id for row in job.quarantine.read().collect()] == ["x"]


def test_rejected_input_report_reconciles_with_decoders_and_imports(
    spark, awkward_shop
):
    rejected, checked = Counter(), {}
    for row in quality.rejected_input_report(spark, awkward_shop).collect():
        rejected[row.source] += row.rejected
        checked[row.source] = row.checked

    def run_reference_query(job_name: str) -> list[tuple]:
        return query_duckdb(awkward_shop, STATEMENTS[job_name])

    accepted = Counter(
        row[0] for row in run_reference_query("topic_decode") if row[3] == "ok"
    )
    accepted["catalog_files"] = len(run_reference_query("book_catalog_import"))
    accepted["customer_files"] = len(run_reference_query("customer_file_import"))
    accepted["schema-changes"] = len(run_reference_query("schema_change_feed"))
    assert checked == {**(accepted + rejected), "purchase_frames": 0}


def test_catalog_import_is_idempotent_and_quarantines_rejects_with_reason(
    spark, tmp_path
):
    entries = [
        {
            "id": "a",
            "volumeInfo": {"title": "📚", "authors": [], "categories": ["x, y", "z"]},
        },
        {"id": 5, "volumeInfo": {"title": "T"}},
        {"id": "b", "volumeInfo": {"title": ""}},
        None,
        {
            "id": "c",
            "volumeInfo": {"title": "T"},
            "saleInfo": {"listPrice": {"amount": 1.005}},
        },
    ]
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    for name, body in {
        "books": json.dumps(entries, indent=1),
        "cut": "[{",
        "none": "[]",
    }.items():
        (input_dir / name).write_text(body)
    for _ in range(2):
        job = files.book_import(
            stream_json_files(spark, str(input_dir)), str(tmp_path / "home")
        )
        job.catch_up()

    books = job.result().select(
        "entry_no", "record_key", "authors", "categories", "price"
    )
    assert to_multiset(books) == Counter(
        [
            (1, "a", "", "x, y, z", 50 * 0xD83D),
            (3, "b", None, None, None),
            (5, "c", None, None, 101),
        ]
    )
    assert to_multiset(job.quarantine.read()) == Counter(
        [
            (
                "books",
                2,
                '{"id":5,"volumeInfo":{"title":"T"}}',
                "id is not of type string",
            ),
            ("books", 4, "null", "id is missing"),
            ("cut", None, "[{", "not a well-formed JSON array"),
        ]
    )


def test_duplicate_json_keys_drop_no_records_with_default_session_config(
    spark, tmp_path
):
    def dump_with_duplicate_key(value: dict) -> str:
        return '{"x": 1, "x": 2, ' + json.dumps(value)[1:]

    book = {
        "id": "b",
        "volumeInfo": {"title": "T"},
        "saleInfo": {"listPrice": {"amount": 1}},
    }
    customer = {field.path: "" for field in files.CUSTOMER_ENTRY} | {"id": 1}
    payloads = {
        "shipping": {"packet": "k", "timestamp": 1, "status": "lost"},
        "schema-changes": {
            "databaseName": "d",
            "ddl": "",
            "source": {"file": "f", "pos": 1},
        },
    }
    data_dir = append_input_files(
        tmp_path,
        catalog_files=[
            {"file_name": "f", "body": f"[{dump_with_duplicate_key(book)}]"}
        ],
        customer_files=[
            {"file_name": "f", "body": f"[{dump_with_duplicate_key(customer)}]"}
        ],
        raw_messages=[
            log_record(0, 0, topic=t, payload=dump_with_duplicate_key(value))
            for t, value in payloads.items()
        ],
    )
    for job in (
        files.book_catalog_import,
        files.customer_file_import,
        files.catalog_inventory_merge,
        messages.schema_change_feed,
    ):
        assert job(spark.newSession(), data_dir).count() == 1
    assert messages.topic_decode(spark.newSession(), data_dir).first().outcome == "ok"
    report = quality.rejected_input_report(spark.newSession(), data_dir).drop("source")
    assert to_multiset(report) == {(None, 0, 1): 4, (None, 0, 0): 4}


def test_oversized_file_is_not_reported_as_malformed(spark, tmp_path):
    large_text = 'a"\\' * 7_000_000
    entries = [{"id": "a", "volumeInfo": {"title": "T"}, "scan": large_text}]
    entries.append({"id": "b", "volumeInfo": {"title": "x" * 2**21}})

    def read_entries(name: str, body: str) -> list:
        shop = Shop(
            spark,
            append_input_files(
                tmp_path / name, catalog_files=[{"file_name": "f", "body": body}]
            ),
        )
        return (
            files.book_entries(shop.read("catalog_files"))
            .select("book_id", "reason")
            .collect()
        )

    assert read_entries("valid", json.dumps(entries)) == [
        ("a", None),
        (
            None,
            f"volumeInfo.title is too long for a text of over {MAX_TEXT_BYTES} bytes",
        ),
    ]
    with pytest.raises(Exception, match=f"more than {MAX_TEXT_BYTES} bytes"):
        read_entries("cut", "[" + " " * MAX_TEXT_BYTES)


def test_out_of_range_prices_are_clamped_to_int32(spark):
    entry = '{"id": "b", "volumeInfo": {"title": ""}, "saleInfo": {"listPrice": {"amount": %s}}}'
    amounts = ["3e7", "1e39", "1e999", "9" * 60, "-1e999"]
    body = f"[{','.join(entry % amount for amount in amounts)}]"
    books = files.book_entries(
        spark.sql("SELECT 'f' AS file_name, ? AS body", [body])
    ).collect()
    assert [book.price for book in books] == [2**31 - 1] * 4 + [-(2**31)]


def test_catalog_merge_is_idempotent(spark, awkward_shop, tmp_path):
    first = files.catalog_inventory_merge(spark, awkward_shop, str(tmp_path))
    second = files.catalog_inventory_merge(spark, awkward_shop, str(tmp_path))
    assert {"insert", "update"} <= {row.merge_action for row in first.collect()}
    assert {row.merge_action for row in second.collect()} == {"keep"}
    assert to_multiset(first.drop("merge_action")) == to_multiset(
        second.drop("merge_action")
    )


@pytest.mark.parametrize("amount", ['"5"', "5.0", "5e0", "2147483648", "true"])
def test_amount_is_not_coerced_to_int(spark, amount):
    payload = (
        f'{{"transactionId":"t","referenceNumber":"p","timestamp":1,"amount":{amount}}}'
    )
    message = spark.sql("SELECT 'payment' AS topic, ? AS payload", [payload])
    decoded = messages.decode_topics(message).select("outcome", "reason", "event_ms")
    assert decoded.first() == ("invalid", "amount is not of type int", None)


def test_topic_table_has_only_its_own_columns(spark, awkward_shop, tmp_path):
    result = messages.topic_decode(spark, awkward_shop, str(tmp_path))
    shipping = spark.read.parquet(f"{tmp_path}/shipping/batch-*")
    quarantine = spark.read.parquet(f"{tmp_path}/quarantine/batch-*")
    assert shipping.columns[-4:] == ["outcome", "packet", "event_ms", "status"]
    quarantined_count = quarantine.dropna(subset=["payload", "reason"]).count()
    assert quarantined_count == result.filter("outcome = 'invalid'").count() > 0


def test_custom_routes_partition_output_by_destination(spark, awkward_shop, tmp_path):
    routes = [("p.*", "money"), ("[^m].*", "rest")]
    messages.route_by_regex(spark, awkward_shop, str(tmp_path), routes)
    partition_dirs = {path.name for path in tmp_path.glob("topics/batch-*/folder=*")}
    assert partition_dirs == {"folder=money", "folder=rest"}
