"""Quality rules: remove per-host boilerplate lines and filter out low-quality documents.

A single pass over the texts computes each document's metrics, sketch and line hashes. Aggregations
and joins use only the hashes and sketches, so assessing a corpus never shuffles text.
"""

import string
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quireflow.llm.arrays import (
    as_lists,
    as_strings,
    as_structs,
    count_per_row,
    flatten_strings,
    lengths_to_offsets,
    offsets_to_row_indices,
    chunked_udf,
    mix64,
)
from quireflow.llm.documents import (
    KEY,
    evaluate_once,
    fingerprint,
    read_table,
    repartition_small_corpus,
    text_or_empty,
    with_new_text,
    join_results,
)
from quireflow.llm.words import Words, hash_strings, is_space, split_words, hash_ngrams
from quireflow.operators.folds import fold_by_key
from quireflow.operators.joins import lookup
from quireflow.storage import materialize, workspace

SYMBOLS = b"#*$%&|<>"
# Line normalization lowercases the text and strips these characters.
IGNORED_IN_LINES = (string.punctuation + string.digits + " \t\r\v\f").encode()

METRICS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
_METRICS_SCHEMA = (
    " bigint, ".join(METRICS)
    + " bigint, sketch binary, lines array<struct<hash bigint, words bigint>>"
)
_SKETCH_BYTES = 128
# Documents that share a line are salted into this many buckets before being compared.
_SALT_BUCKETS_PER_LINE = 64


@dataclass(frozen=True)
class QualityRules:
    """Quality thresholds that a document must meet.

    A document fails the base checks if it has fewer than ``min_words`` words, or if more than
    ``max_repeat_percent`` of its words are in repeated n-grams of ``repeat_window`` words.

    A line is *boilerplate* for a host if it appears in more than ``max_line_documents`` of its
    documents, regardless of host size. Near-duplicates, which share roughly ``near_copy_percent``
    of their bigrams or more, count as one document, and lines with fewer than ``min_line_words``
    words are assumed to repeat by chance. Neither exception applies to a line that appears in more
    than ``max_line_percent`` of the host's documents.

    A document is *depleted* if boilerplate removal drops more than ``max_removed_percent`` of its
    words, or leaves fewer than ``min_words``.
    """

    min_words: int = 20
    repeat_window: int = 8
    max_repeat_percent: float = 30
    max_line_documents: int = 4
    max_line_percent: float = 1
    max_removed_percent: float = 50
    min_line_words: int = 3
    near_copy_percent: float = 80


def assess_quality(
    docs: DataFrame, rules: QualityRules = QualityRules(), host: str = "source"
) -> DataFrame:
    """Return one row per document with its quality metrics and pass/fail flags.

    - ``n_words``, ``word_chars``, ``n_symbols``: counts of words, their code points, and
      ``SYMBOLS``.
    - ``n_dup_lines``: lines with at least one word that duplicate an earlier line of the text.
    - ``n_repeat_words``: words in n-grams that occur more than once in the text.
    - ``removed_lines`` (0-based) and ``n_removed_words``: boilerplate lines and their word count.
    - ``base_failed``, ``depleted``, and ``kept``, which is true when the other two are false.

    Exact duplicates count as one document, so a frequently copied text does not become boilerplate.
    Documents with a null host are grouped as one host. Lines of only digits and punctuation are
    never boilerplate. A null or empty text scores 0 on every metric and fails.
    """
    metrics_udf = chunked_udf(
        partial(_compute_metrics, repeat_window=rules.repeat_window), _METRICS_SCHEMA
    )
    metrics = docs.select(
        "doc_id",
        fingerprint(host),
        F.xxhash64(host).alias("host"),
        F.xxhash64(text_or_empty()).alias("content"),
        metrics_udf(F.make_valid_utf8(text_or_empty())).alias("measured"),
    )
    with workspace() as stage:
        metrics = stage(metrics.select(*KEY, "host", "content", "measured.*"))
        doc_cols = [*KEY, "host", "content", "sketch"]
        lines = (
            metrics.select(*doc_cols, F.posexplode("lines").alias("number", "line"))
            .select(*doc_cols, "number", "line.*")
            .filter(F.col("hash").isNotNull())
        )
        doc_count = F.count_distinct("content")
        repeated = lines.groupBy("host", "hash").agg(doc_count.alias("documents"))
        repeated = stage(repeated.filter(F.col("documents") > rules.max_line_documents))
        host_counts = metrics.groupBy("host").agg(doc_count.alias("host_documents"))
        repeated = stage(
            lookup(repeated, host_counts, ["host"], "inner", salt_by=["hash"])
        )
        is_common = 100 * F.col("documents") > rules.max_line_percent * F.col(
            "host_documents"
        )
        common = repeated.filter(is_common).select("host", "hash")
        uncommon = repeated.filter(~is_common).select("host", "hash")
        long_lines = lines.filter(F.col("words") >= rules.min_line_words)
        candidates = lookup(
            long_lines, uncommon, ["host", "hash"], "inner", salt_by=[*KEY, "number"]
        )
        boilerplate = stage(
            common.unionByName(_find_boilerplate_lines(candidates, rules))
        )
        removed = (
            lookup(
                lines, boilerplate, ["host", "hash"], "inner", salt_by=[*KEY, "number"]
            )
            .groupBy(*KEY)
            .agg(
                F.sort_array(F.collect_set(F.struct("number", "words"))).alias(
                    "removed"
                )
            )
        )
        return materialize(
            _apply_rules(lookup(metrics, removed, KEY), rules), "quality"
        )


def clean_documents(
    docs: DataFrame, rules: QualityRules = QualityRules(), host: str = "source"
) -> DataFrame:
    """Return the documents that pass ``assess_quality``, with boilerplate lines removed."""
    passed = (
        assess_quality(docs, rules, host)
        .filter("kept")
        .select(*KEY, "removed_lines")
        .distinct()
    )
    text = F.col("row.text")
    removed = F.col("removed_lines")
    cleaned = F.when(F.size(removed) > 0, _remove_lines(text, removed)).otherwise(text)
    return with_new_text(join_results(docs, passed, "inner", host), cleaned)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics, boilerplate counts and pass/fail flags."""
    return assess_quality(repartition_small_corpus(read_table(spark, data_dir))).select(
        "doc_id",
        *METRICS,
        "base_failed",
        "kept",
        F.size("removed_lines").cast("long").alias("n_removed_lines"),
        "n_removed_words",
    )


def _find_boilerplate_lines(candidates: DataFrame, rules: QualityRules) -> DataFrame:
    """Return the lines that exceed the document limit even when near-duplicates count as one.

    Dissimilar documents are selected in two stages, first per salt bucket and then across buckets,
    so no task receives every document containing a line. Selection stops at one over the limit,
    which is enough to classify the line.
    """

    def select_dissimilar(
        selected: list[np.ndarray], sketch: bytes
    ) -> tuple[list[np.ndarray], tuple[bool]]:
        current = np.frombuffer(sketch, np.uint8)
        is_selected = len(selected) <= rules.max_line_documents and all(
            _estimate_overlap_percent(current, other) < rules.near_copy_percent
            for other in selected
        )
        return [*selected, current] if is_selected else selected, (is_selected,)

    df = candidates.select("host", "hash", "content", "sketch").distinct()
    df = df.withColumn("part", F.pmod("content", F.lit(_SALT_BUCKETS_PER_LINE)))
    for keys in (["host", "hash", "part"], ["host", "hash"]):
        df = fold_by_key(
            df,
            keys,
            ["content"],
            ["sketch"],
            list,
            select_dissimilar,
            "is_picked boolean",
        )
        df = df.filter("is_picked").drop("is_picked")
    doc_counts = df.groupBy("host", "hash").count()
    return doc_counts.filter(F.col("count") > rules.max_line_documents).select(
        "host", "hash"
    )


def _estimate_overlap_percent(sketch: np.ndarray, other: np.ndarray) -> float:
    """Estimate the Dice similarity of two texts' bigram sets, as a percentage."""
    occupied = (sketch | other) > 0
    n_matches = np.count_nonzero(occupied & (sketch == other))
    return 200 * n_matches / (np.count_nonzero(occupied) + n_matches)


def _apply_rules(metrics: DataFrame, rules: QualityRules) -> DataFrame:
    n_words = F.col("n_words")
    zero = F.lit(0).cast("long")
    n_removed = F.coalesce(
        F.aggregate("removed.words", zero, lambda acc, x: acc + x), zero
    )
    repetitive = 100 * F.col("n_repeat_words") > rules.max_repeat_percent * n_words
    base_failed = (n_words < rules.min_words) | repetitive
    too_short_after_removal = (n_removed > 0) & (n_words - n_removed < rules.min_words)
    depleted = too_short_after_removal | (
        100 * n_removed > rules.max_removed_percent * n_words
    )
    return metrics.select(
        *KEY,
        *METRICS,
        F.coalesce("removed.number", F.array()).alias("removed_lines"),
        n_removed.alias("n_removed_words"),
        base_failed.alias("base_failed"),
        depleted.alias("depleted"),
        (~base_failed & ~depleted).alias("kept"),
    )


def _remove_lines(text: Column, line_indices: Column) -> Column:
    def join_remaining_lines(lines: Column) -> Column:
        remaining = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), line_indices
        )
        return F.array_join(F.transform(remaining, lambda i: lines[i]), "\n")

    return evaluate_once(F.split(text, "\n"), join_remaining_lines)


def _compute_metrics(texts: pa.Array, repeat_window: int) -> pa.Array:
    data, offsets = flatten_strings(texts)
    words = split_words(data, offsets)
    is_space_or_continuation = is_space(data) | ((data & 0xC0) == 0x80)

    lines = pc.split_pattern(texts, "\n")
    line_offsets = lengths_to_offsets(lines.value_lengths().to_numpy())
    line_starts = np.sort(
        np.concatenate([offsets, np.flatnonzero(data == ord("\n")) + 1])
    )
    line_words = np.diff(np.searchsorted(words.starts, line_starts))
    is_duplicate = _flag_duplicate_lines(lines.flatten(), line_offsets) & (
        line_words > 0
    )
    return as_structs(
        n_words=np.diff(words.offsets),
        word_chars=np.diff(offsets) - count_per_row(is_space_or_continuation, offsets),
        n_symbols=count_per_row(np.isin(np.arange(256), list(SYMBOLS))[data], offsets),
        n_dup_lines=count_per_row(is_duplicate, line_offsets),
        n_repeat_words=count_per_row(
            _in_repeated_window(words, repeat_window), words.offsets
        ),
        sketch=_sketches(words),
        lines=as_lists(
            as_structs(hash=_line_hashes(texts), words=line_words), line_offsets
        ),
    )


def _sketches(words: Words) -> pa.Array:
    """Build a one-permutation MinHash sketch of each text's bigrams.

    Each bin stores one byte derived from its minimum hash, or 0 if the bin is empty.
    """
    hashes, offsets = hash_ngrams(words, 2)
    sentinel = np.iinfo(np.int64).max
    min_hashes = np.full((len(offsets) - 1) * _SKETCH_BYTES, sentinel)
    np.minimum.at(
        min_hashes,
        offsets_to_row_indices(offsets) * _SKETCH_BYTES + hashes % _SKETCH_BYTES,
        hashes,
    )
    signatures = np.where(
        min_hashes == sentinel, 0, min_hashes // _SKETCH_BYTES % 255 + 1
    ).astype(np.uint8)
    return as_strings(signatures, np.arange(len(offsets)) * _SKETCH_BYTES).cast(
        pa.binary()
    )


def _line_hashes(texts: pa.Array) -> pa.Array:
    """Hash each normalized line, returning null for lines that normalize to an empty string."""
    lowered = b"\n".join(pc.utf8_lower(texts).cast(pa.large_binary()).to_pylist())
    hashes = hash_strings(lowered.translate(None, IGNORED_IN_LINES).split(b"\n"))
    return pa.array(hashes, mask=hashes == hash_strings([b""])[0])


def _flag_duplicate_lines(lines: pa.Array, offsets: np.ndarray) -> np.ndarray:
    codes = (
        offsets_to_row_indices(offsets) << 32
        | lines.dictionary_encode().indices.to_numpy()
    )
    is_duplicate = np.ones(len(codes), bool)
    is_duplicate[np.unique(codes, return_index=True)[1]] = False
    return is_duplicate


def _in_repeated_window(words: Words, width: int) -> np.ndarray:
    hashes, offsets = hash_ngrams(words, width)
    row_indices = offsets_to_row_indices(offsets)
    hashes ^= mix64(row_indices)
    sorted_hashes = np.sort(hashes)
    duplicate_hashes = pa.array(
        sorted_hashes[1:][sorted_hashes[1:] == sorted_hashes[:-1]]
    )
    repeated = np.flatnonzero(pc.is_in(hashes, duplicate_hashes))
    window_starts = repeated + (words.offsets - offsets)[row_indices[repeated]]
    covered = np.zeros(len(words.hashes), bool)
    for i in range(width):
        covered[window_starts + i] = True
    return covered
