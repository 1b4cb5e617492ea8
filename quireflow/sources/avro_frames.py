"""Confluent wire format: a zero magic byte, a four-byte schema ID, then one Avro binary record.

Spark's Avro functions require an optional package, and ``from_avro`` accepts trailing bytes, which
this module treats as a malformed frame. Frames are therefore encoded with column expressions and
decoded by a vectorized reader, one field at a time. Both support only the types the shop uses.
"""

import sys
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class AvroField(NamedTuple):
    """A ``string``, ``int``, ``bigint`` or ``array<string>`` field; a null union if optional."""

    column: str
    type: str = "string"
    required: bool = True


class FrameSchema(NamedTuple):
    """A registered schema ID and the record's fields in wire order."""

    schema_id: int
    fields: tuple[AvroField, ...]


def encode_frame(schema: FrameSchema) -> Column:
    """Encode a row as an Avro frame, or null if a required value or an array item is null."""
    hex_parts = [F.lit(f"00{schema.schema_id:08x}")]
    for column, type_name, required in schema.fields:
        value = _encode_value_as_hex(F.col(column), type_name)
        union_value = F.when(F.col(column).isNull(), "00").otherwise(
            F.concat(F.lit("02"), value)
        )
        hex_parts.append(value if required else union_value)
    return F.unhex(F.concat(*hex_parts))


def with_decoded_frame(
    df: DataFrame, payload_col: str, schema: FrameSchema
) -> DataFrame:
    """Add the decoded fields as columns. Malformed frames get nulls and an error ``reason``.

    Tombstones get null fields and no reason. Only bodies with a valid header are sent to the UDF.
    """
    frame = F.col(payload_col)
    size = F.length(payload_col)
    header_error = (
        F.when((size > 0) & (frame.substr(1, 1) != F.lit(b"\0")), "unknown first byte")
        .when(size < 5, "cut short")
        .when(
            frame.substr(2, 4) != F.lit(schema.schema_id.to_bytes(4)),
            "unknown schema id",
        )
    )
    raw_fields = [
        f"{f.column} {f.type.replace('string', 'binary')}" for f in schema.fields
    ]

    @F.arrow_udf(", ".join([*raw_fields, "reason string"]))
    def decode(bodies: pa.Array) -> pa.Array:
        return decode_records(bodies, schema.fields)

    values = {f.column: F.col("_record")[f.column].cast(f.type) for f in schema.fields}
    all_text = F.concat_ws(
        " ", *[values[f.column] for f in schema.fields if "string" in f.type]
    )
    utf8_error = F.when(~F.is_valid_utf8(all_text), "text is not UTF-8")
    return (
        df.withColumn(
            "_record", decode(F.when(header_error.isNull(), F.substr(frame, F.lit(6))))
        )
        .withColumn("reason", F.coalesce(header_error, utf8_error, "_record.reason"))
        .withColumns(
            {name: F.when(F.col("reason").isNull(), v) for name, v in values.items()}
        )
        .drop("_record")
    )


def decode_records(bodies: pa.Array, fields: tuple[AvroField, ...]) -> pa.Array:
    """Decode each body up to its first error, reported in ``reason``. Strings remain bytes."""
    reader = _VectorizedAvroReader(bodies)
    columns = {}
    for column, type_name, required in fields:
        rows = np.flatnonzero(reader.sound)
        if not required:
            union_index = reader.numbers(rows)
            reader.fail(
                rows[(union_index < 0) | (union_index > 1)], "unknown union branch"
            )
            rows = rows[union_index == 1]
        indices = np.full(len(bodies), -1)
        indices[rows] = np.arange(len(rows))
        columns[column] = reader.values(rows, type_name).take(
            pa.array(indices, mask=indices < 0)
        )
    reader.fail(np.flatnonzero(reader.at < reader.end), "bytes left over")
    columns["reason"] = pa.array(reader.reasons, pa.string())
    return pa.StructArray.from_arrays(list(columns.values()), list(columns))


def _encode_value_as_hex(value: Column, type_name: str) -> Column:
    if type_name == "string":
        return F.concat(
            _encode_value_as_hex(F.octet_length(value), "int"), F.hex(value)
        )
    if type_name == "array<string>":
        items = F.array_join(
            F.transform(value, lambda item: _encode_value_as_hex(item, "string")), ""
        )
        block = F.when(
            F.size(value) > 0,
            F.concat(_encode_value_as_hex(F.size(value), "int"), items),
        )
        has_no_nulls = F.forall(value, lambda item: item.isNotNull())
        return F.when(has_no_nulls, F.concat_ws("", block, F.lit("00")))

    long_value = value.cast("long")
    zigzag = F.shiftleft(long_value, 1).bitwiseXOR(F.shiftright(long_value, 63))
    varint_bytes = []
    for shift in range(0, 32 if type_name == "int" else 64, 7):
        remaining = F.shiftrightunsigned(zigzag, shift)
        continuation_bit = F.when(
            F.shiftrightunsigned(remaining, 7) != 0, 0x80
        ).otherwise(0)
        byte = F.lpad(F.hex(remaining.bitwiseAND(0x7F) + continuation_bit), 2, "0")
        varint_bytes.append(
            F.when(remaining != 0, byte).otherwise("") if shift else byte
        )
    return F.concat(*varint_bytes)


class _VectorizedAvroReader:
    """An Avro reader with one cursor per body. Reads advance the cursors indexed by ``rows``.

    A body stops decoding at its first error, and later reads return zeros and empty strings.
    """

    def __init__(self, bodies: pa.Array):
        filled = bodies.cast(pa.large_binary()).fill_null(b"")
        _, offsets, data = filled.buffers()
        offsets = np.frombuffer(offsets, np.int64)[filled.offset :][: len(filled) + 1]
        self.data = np.frombuffer(data or b"", np.uint8)
        self.at = offsets[:-1].copy()
        self.end = offsets[1:]
        self.sound = np.array(bodies.is_valid())
        self.reasons = np.full(len(bodies), None)

    def fail(self, rows: np.ndarray, reason: str) -> None:
        self.reasons[rows[self.sound[rows]]] = reason
        self.sound[rows] = False

    def values(self, rows: np.ndarray, type_name: str) -> pa.Array:
        if type_name == "string":
            return self._gathered(*self._spans(rows))
        if type_name == "array<string>":
            return self._lists(rows)
        bits = 32 if type_name == "int" else 64
        return pa.array(self.numbers(rows, bits).astype(f"int{bits}"))

    def numbers(self, rows: np.ndarray, bits: int = 64) -> np.ndarray:
        """Decode one zigzag varint per row (seven bits per byte, least significant first)."""
        zigzag = np.zeros(len(rows), np.uint64)
        pending = np.flatnonzero(self.sound[rows])
        for shift in range(0, bits, 7):
            active = rows[pending]
            self.fail(active[self.at[active] == self.end[active]], "cut short")
            pending = pending[self.sound[active]]
            active = active[self.sound[active]]
            if not len(active):
                break
            byte = self.data[self.at[active]].astype(np.uint64)
            self.at[active] += 1
            zigzag[pending] |= (byte & 0x7F) << shift
            if shift + 7 >= bits:
                self.fail(active[byte >> (bits - shift) > 0], "number out of range")
            pending = pending[byte >= 0x80]
        return (
            (zigzag >> 1).astype(np.int64) ^ -(zigzag & 1).astype(np.int64)
        ) * self.sound[rows]

    def _spans(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Consume each row's next string and return its start offset and length."""
        lengths = self.numbers(rows)
        starts = self.at[rows]
        self.fail(rows[lengths < 0], "negative length")
        self.fail(rows[lengths > self.end[rows] - starts], "cut short")
        lengths *= self.sound[rows]
        self.at[rows] += lengths
        return starts, lengths

    def _gathered(self, starts: np.ndarray, lengths: np.ndarray) -> pa.Array:
        offsets = np.append(0, lengths.cumsum())
        data = self.data[
            np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])
        ]
        buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
        return pa.Array.from_buffers(pa.binary(), len(starts), buffers)

    def _lists(self, rows: np.ndarray) -> pa.Array:
        """Decode count-prefixed array blocks up to a zero count, one item per row in each pass."""
        remaining = np.zeros(len(rows), np.int64)
        pending = np.arange(len(rows))
        items = []
        while len(pending) or not items:
            at_block_start = pending[remaining[pending] == 0]
            counts = self.numbers(rows[at_block_start])
            # A negative count is followed by the block's size in bytes.
            self.numbers(rows[at_block_start[counts < 0]])
            remaining[at_block_start] = np.abs(np.maximum(counts, 1 - 2**63))
            pending = pending[(remaining[pending] > 0) & self.sound[rows[pending]]]
            items.append([pending, *self._spans(rows[pending])])
            remaining[pending] -= 1
        parent_indices, starts, lengths = np.hstack(items)
        order = np.argsort(parent_indices, kind="stable")
        offsets = np.searchsorted(
            parent_indices[order], np.arange(len(rows) + 1)
        ).astype(np.int32)
        return pa.ListArray.from_arrays(
            offsets, self._gathered(starts[order], lengths[order])
        )
