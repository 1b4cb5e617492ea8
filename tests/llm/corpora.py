"""Helpers for building small test corpora. All text is synthetic."""

import random
from collections import Counter
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)
# Column names the operators use internally, added to inputs to test for name collisions.
CLASHING_COLUMNS = (
    "key row fingerprint item size kept host copies findings batch blocks words point range number "
    "new_text token_ids n_tokens label path rule copy entry _salt _block _table_url"
).split()


def random_text(seed: int, num_words: int) -> str:
    """Generate a deterministic sequence of random words that differs for each seed."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices("ghilmnoprstuéß", k=rng.randint(2, 9)))
        for _ in range(num_words)
    )


def replace_words(text: str, seed: int, num_edits: int) -> str:
    """Return ``text`` with ``num_edits`` randomly chosen words replaced."""
    words = text.split(" ")
    for index, position in enumerate(
        random.Random(seed).sample(range(len(words)), num_edits)
    ):
        words[position] = f"x{seed}y{index}"
    return " ".join(words)


def edge_case_rows(first_id: int = 9000) -> list[tuple]:
    """Return ``(doc_id, text, source)`` rows with nulls, blanks, duplicates and very long text."""
    duplicate_row = (first_id, random_text(901, 60), "odd")
    return [
        duplicate_row,
        duplicate_row,
        (first_id + 1, None, "odd"),
        (first_id + 2, "", None),
        (first_id + 3, " \t\r\n\v\f", "odd"),
        (first_id + 4, random_text(902, 40), None),
        (first_id + 4, random_text(903, 45), "odd"),
        (None, random_text(904, 50), "odd"),
        (None, None, None),
        (first_id + 5, random_text(905, 60_000), "odd"),
        (-(2**63), "😀 \x00 中文\u00a0x\u2028y", ""),
    ]


def documents_table(rows: list[tuple]) -> pa.Table:
    """Build an Arrow table of documents from ``(doc_id, text)`` or ``(doc_id, text, source)``."""
    full_rows = [
        (*row, "web")[:3] + (None if row[1] is None else len(row[1]),) for row in rows
    ]
    return pa.Table.from_pylist(
        [dict(zip(DOCUMENT_SCHEMA.names, row)) for row in full_rows], DOCUMENT_SCHEMA
    )


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit("mine") for name in [*CLASHING_COLUMNS, "a.b"]})


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Build a documents DataFrame with extra columns that collide with internal column names."""
    return with_clashing_columns(spark.createDataFrame(documents_table(rows)))


def load_sample_rows(data_dir: Path) -> list[tuple]:
    """Read the sample documents in ``data_dir`` as ``(doc_id, text, source)`` tuples."""
    return to_tuples(
        pq.read_table(data_dir / "documents.parquet", columns=DOCUMENT_SCHEMA.names[:3])
    )


def write_documents(data_dir: Path, rows: list[tuple]) -> str:
    """Write ``rows`` plus ``CLASHING_COLUMNS`` to documents.parquet and return the directory."""
    table = documents_table(rows)
    for name in CLASHING_COLUMNS:
        table = table.append_column(name, pa.array(["mine"] * len(rows), pa.string()))
    pq.write_table(table, data_dir / "documents.parquet")
    return str(data_dir)


def to_tuples(data: DataFrame | pa.Table) -> list[tuple]:
    table = data.toArrow() if isinstance(data, DataFrame) else data
    return [tuple(row.values()) for row in table.to_pylist()]


def assert_same_rows(actual: DataFrame | pa.Table, expected: list[tuple]) -> None:
    actual_counts = Counter(to_tuples(actual))
    expected_counts = Counter(expected)
    unexpected = str(list(actual_counts - expected_counts))[:1000]
    missing = str(list(expected_counts - actual_counts))[:1000]
    assert (unexpected, missing) == ("[]", "[]")
