"""Strict JSON parsing and validation against a declared schema.

``from_json`` coerces any value in a string field to a string, so it cannot distinguish ``"1010"``
from ``1010``. Parsing to Spark's variant type preserves each value's JSON type, so a mistyped
record can be rejected with a reason instead of being coerced.

For duplicate keys, the last value is used. Spark only exposes this as a session setting, so parsing
JSON enables ``spark.sql.variant.allowDuplicateKeys``.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quireflow.sources.shop import NO_FILE_AGE_LIMIT_OPTIONS

# Maps each declared type to LIKE patterns for the variant types it accepts.
_ACCEPTED_JSON_TYPES = {
    "string": ["STRING"],
    "int": ["BIGINT"],
    "bigint": ["BIGINT"],
    "float": ["BIGINT", "DOUBLE", "DECIMAL%"],
    "array<string>": ["ARRAY<STRING>", "ARRAY<VOID>"],
}

# Spark's parser may reject a document above this size even if it is valid. Such a document is
# reparsed with long strings truncated, which only invalidates records that need those strings. If
# parsing fails again and it is still over the limit, the job fails instead of marking it malformed.
MAX_TEXT_BYTES = 16 << 20
STRING_TRUNCATION_LENGTH = 1 << 20

_STRING_CHAR_PATTERN = r'(?:[^"\\\x00-\x1f]|\\["\\/bfnrt]|\\u\p{XDigit}{4})'


@dataclass(frozen=True)
class JsonField:
    """Maps a dotted JSON path to a typed output column. JSON null is treated as missing."""

    column: str
    path: str
    type: str = "string"
    required: bool = True


def stream_json_files(spark: SparkSession, input_dir: str) -> DataFrame:
    """Stream the files in ``input_dir``, one row per file with ``file_name`` and ``body``."""
    files_df = spark.readStream.options(**NO_FILE_AGE_LIMIT_OPTIONS).text(
        input_dir, wholetext=True
    )
    return files_df.select(
        F.col("_metadata.file_name").alias("file_name"), F.col("value").alias("body")
    )


def parse_json_objects(
    df: DataFrame, json_col: str, schema: Sequence[JsonField]
) -> DataFrame:
    """Parse the JSON object in ``json_col`` and add a column for each schema field.

    ``reason`` holds the validation error, or null for a valid record. All schema columns are null
    for an invalid record.
    """
    return _with_fields(
        _with_parsed_document(df, json_col),
        [(F.lit(True), schema)],
        _malformed_json_reason(),
    )


def parse_tagged_json_objects(
    df: DataFrame,
    json_col: str,
    tag_col: str,
    schemas: Mapping[str, Sequence[JsonField]],
) -> DataFrame:
    """Like ``parse_json_objects``, but parse several record types in a single pass.

    ``tag_col`` selects each row's schema, and rows with an unknown tag are dropped. Columns that
    are not in a row's schema are null.
    """
    parsed_df = _with_parsed_document(
        df.filter(F.col(tag_col).isin(*schemas)), json_col
    )
    cases = [(F.col(tag_col) == tag, schema) for tag, schema in schemas.items()]
    return _with_fields(parsed_df, cases, _malformed_json_reason())


def parse_json_arrays(
    df: DataFrame, json_col: str, schema: Sequence[JsonField]
) -> DataFrame:
    """Explode the JSON array in ``json_col`` and validate each entry as in ``parse_json_objects``.

    ``entry_no`` is 1-based. Input that is not an array produces a single row with a ``reason`` and
    a null ``entry_no``. ``json_col`` is replaced by ``payload``, which holds the rejected input.
    """
    arrays_df = _with_parsed_document(df, json_col).withColumn(
        "_entries", F.try_variant_get("_document", "$", "array<variant>")
    )
    other_cols = [name for name in df.columns if name != json_col]
    unparsed_payload = F.when(F.col("_entries").isNull(), F.col(json_col))
    exploded = F.posexplode_outer("_entries").alias("entry_no", "_document")
    entries_df = arrays_df.withColumn("payload", unparsed_payload).select(
        *other_cols, "payload", "_was_cut", exploded
    )
    entries_df = entries_df.filter(
        F.col("entry_no").isNotNull() | F.col("payload").isNotNull()
    )
    validated_df = _with_fields(
        entries_df.withColumns(
            {"entry_no": F.col("entry_no") + 1, "_entry": F.col("_document")}
        ),
        [(F.lit(True), schema)],
        F.when(F.col("entry_no").isNull(), "not a well-formed JSON array"),
    )
    rejected_payload = F.when(
        F.col("reason").isNotNull(), F.coalesce("payload", F.to_json("_entry"))
    )
    return validated_df.withColumn("payload", rejected_payload).drop("_entry")


def _malformed_json_reason() -> Column:
    return F.when(F.col("_document").isNull(), "malformed JSON")


def _with_parsed_document(df: DataFrame, json_col: str) -> DataFrame:
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    checksum = F.xxhash64(json_col)

    def parse_with_checksum(json_text: Column) -> Column:
        # Spark stops parsing after the first complete value. Wrap the input in an array, followed
        # by its checksum, to detect any trailing content.
        suffix = F.concat(F.lit(","), checksum.cast("string"), F.lit("]"))
        return F.try_parse_json(F.concat(F.lit("["), json_text, suffix))

    string_pattern = rf'((?<!\\)"{_STRING_CHAR_PATTERN}{{0,{STRING_TRUNCATION_LENGTH}}}+){_STRING_CHAR_PATTERN}*+"'
    needs_truncation = F.col("_document").isNull() & (
        F.octet_length(json_col) > MAX_TEXT_BYTES
    )
    error_message = f"a JSON text of more than {MAX_TEXT_BYTES} bytes cannot be parsed; split or mend it"
    size_error = F.when(
        F.octet_length("_cut") > MAX_TEXT_BYTES, F.raise_error(error_message)
    )
    checksum_matches = F.try_variant_get("_document", "$[1]", "bigint") == checksum
    return (
        df.withColumn("_document", parse_with_checksum(F.col(json_col)))
        .withColumn(
            "_cut",
            F.when(needs_truncation, F.regexp_replace(json_col, string_pattern, '$1"')),
        )
        .withColumn(
            "_document",
            F.coalesce("_document", parse_with_checksum(F.col("_cut")), size_error),
        )
        .withColumn(
            "_document",
            F.when(checksum_matches, F.try_variant_get("_document", "$[0]", "variant")),
        )
        .withColumn("_was_cut", F.col("_cut").isNotNull())
        .drop("_cut")
    )


def _with_fields(
    df: DataFrame,
    cases: Sequence[tuple[Column, Sequence[JsonField]]],
    parse_error: Column,
) -> DataFrame:
    """Extract and validate fields. ``cases`` pairs each row condition with the schema to apply."""
    type_exprs, value_exprs = {}, {}
    for condition, schema in cases:
        for field in schema:
            path = f"$.{field.path}"
            type_col = f"_kind_{field.column}"
            actual_type = F.schema_of_variant(
                F.try_variant_get("_document", path, "variant")
            )
            value = F.try_variant_get("_document", path, field.type)
            type_exprs[type_col] = F.when(condition, actual_type).otherwise(
                type_exprs.get(type_col)
            )
            value_exprs[field.column] = F.when(condition, value).otherwise(
                value_exprs.get(field.column)
            )
    field_errors = [
        F.when(condition, F.coalesce(*map(_field_validation_error, schema)))
        for condition, schema in cases
    ]
    return (
        df.withColumns(type_exprs | value_exprs)
        .withColumn("reason", F.coalesce(parse_error, *field_errors))
        .withColumns(
            {
                name: F.when(F.col("reason").isNull(), F.col(name))
                for name in value_exprs
            }
        )
        .drop("_document", "_was_cut", *type_exprs)
    )


def _field_validation_error(field: JsonField) -> Column:
    value = F.col(field.column)
    actual_type = F.col(f"_kind_{field.column}")
    type_matches = (
        reduce(or_, map(actual_type.like, _ACCEPTED_JSON_TYPES[field.type]))
        & value.isNotNull()
    )
    if field.type.startswith("array"):
        type_matches &= ~F.exists(value, lambda item: item.isNull())
    # An escaped surrogate pair is one character, so a truncated string may be only half the limit.
    may_be_truncated = F.col("_was_cut") & (
        F.length(value.cast("string")) >= STRING_TRUNCATION_LENGTH // 2
    )
    missing_error = f"{field.path} is missing" if field.required else None
    return (
        F.when(actual_type.isNull() | (actual_type == "VOID"), missing_error)
        .when(~type_matches, f"{field.path} is not of type {field.type}")
        .when(
            may_be_truncated,
            f"{field.path} is too long for a text of over {MAX_TEXT_BYTES} bytes",
        )
    )
