"""Detect and redact credentials, using a ledger to scan incrementally.

Each file version is a *blob*, identified by the SHA-256 of its text. The ledger records the rule
versions each blob has been scanned with, along with their findings. A run scans only the
(blob, rule version) pairs missing from the ledger, reads each such blob from a single path, and
joins the findings back to all paths. As a result, only new or changed rules run on previously
scanned blobs. The ledger stores offsets, never the secrets themselves.
"""

import codecs
import hashlib
import uuid
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quireflow import storage
from quireflow.llm.documents import (
    KEY,
    evaluate_once,
    fingerprint,
    read_table,
    text_or_empty,
    with_new_text,
    join_results,
)
from quireflow.operators.joins import lookup


class SecretRule(NamedTuple):
    """A detection rule that reports the leftmost non-overlapping matches of a Java regex.

    ``pattern`` must never match an empty string. A match is dropped if its capture ``group`` is
    shorter than ``min_length``. ``marker`` is a substring that every match contains or follows. It
    acts as a prefilter, so most texts are skipped without running the regex.
    """

    kind: str
    pattern: str
    marker: str = ""
    group: int = 0
    min_length: int = 1

    @property
    def version(self) -> str:
        """An identifier that changes whenever the rule definition changes."""
        return (
            f"{self.kind}@{hashlib.sha256(repr(tuple(self)).encode()).hexdigest()[:12]}"
        )


# Assignments to credential-like names, cloud access key ids, and long hexadecimal keys.
BASE_RULES = (
    SecretRule(
        "assign",
        "(?i)(password|passwd|secret|token|api_?key)"
        r"""["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=6,
    ),
    SecretRule("access", "AKIA[A-Z0-9]{16,}", marker="AKIA"),
    SecretRule("hex", "[0-9a-f]{24,}"),
)
# Matches through a key's END line. The search stops at the next key to avoid rescanning text.
_TERMINATED_KEY_PATTERN = (
    r"(?:[^-]++|(?!-----(?:END \1|BEGIN [A-Z ]*PRIVATE KEY)-----)-)*+-----END \1-----"
)
# Fallback for keys with no END line: matches headers, long Base64 runs, and short runs that end a
# line. Lines may be indented, quoted, commented out, or joined by spaces or escaped line breaks.
_UNTERMINATED_KEY_PATTERN = (
    r"""(?:(?:[\s"'`,+>#*/]|\\++[nrt]?)*+"""
    r"(?:(?:Proc-Type|DEK-Info):\x20*+\w++(?:[,-]\w++)*+"
    r"|[A-Za-z0-9+/=]{16,}+"
    r"""|[A-Za-z0-9+/=]++(?:(?<==)|(?=[\x20\t]*+(?:[\r\n"'`\\]|\.\.\.|-----|$)))))*+"""
)
# Well-known key and token formats, and credentials embedded in URLs.
RULES = (
    *BASE_RULES,
    SecretRule(
        "private_key",
        f"-----BEGIN ([A-Z ]*PRIVATE KEY)-----(?:{_TERMINATED_KEY_PATTERN}|{_UNTERMINATED_KEY_PATTERN})",
        marker="PRIVATE KEY-----",
    ),
    SecretRule("github", r"gh[pousr]_[A-Za-z0-9]{36,}|github_pat_\w{22,}", marker="_"),
    SecretRule("slack", "xox[abprs]-[A-Za-z0-9-]{10,}", marker="xox"),
    SecretRule(
        "jwt", r"(?<![\w-])eyJ[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{8,}", marker=".eyJ"
    ),
    SecretRule("url_login", r"(?<=://)[^\s/:@]++:[^\s/@]{3,}+(?=@)", marker="://"),
)
PLACEHOLDER = "[REDACTED]"

_LEDGER_SCHEMA = (
    "blob_id binary, scanned array<string>, "
    "findings array<struct<rule_version string, start bigint, end bigint>>"
)


def scan_secrets(
    versions: DataFrame,
    ledger: str | None = None,
    rules: Sequence[SecretRule] = RULES,
    path: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Scan each row and return its ``path`` columns, ``fingerprint``, ``blob_id`` and ``findings``.

    Each finding has a ``kind``, a ``start`` and an exclusive ``end``. Offsets are in code points
    and span the full match. Findings are sorted by start, then by rule order. A null text is
    treated as the empty blob and has no findings. ``ledger`` is a directory that persists between
    runs; omitting it triggers a full scan.
    """
    spark, rules = versions.sparkSession, list(dict.fromkeys(rules))
    if not rules:
        raise ValueError("there must be a rule to scan with")
    ledger = ledger or storage.create_scratch_folder(spark, "ledger")
    rule_versions = F.lit([rule.version for rule in rules])
    blob_id = F.unhex(F.sha2(text_or_empty(), 256)).alias("blob_id")
    path_hash = F.xxhash64(*path)
    with storage.workspace() as stage:
        manifest = stage(versions.select(*path, fingerprint(), blob_id))
        scanned = (
            read_ledger(spark, ledger).groupBy("blob_id").agg(_gathered("scanned"))
        )
        pending = stage(
            manifest.groupBy("blob_id")
            .agg(F.min(path_hash).alias("place"))
            .join(scanned, "blob_id", "left")
            .select(
                F.struct("place", "blob_id").alias("copy"),
                F.array_except(rule_versions, F.coalesce("scanned", F.array())).alias(
                    "scanned"
                ),
            )
            .filter(F.size("scanned") > 0)
        )
        if not pending.isEmpty():
            join_key = (
                F.struct(path_hash, blob_id)
                .cast(pending.schema["copy"].dataType)
                .alias("copy")
            )
            texts = versions.select(join_key, text_or_empty().alias("text"))
            entries = _scan(texts.join(pending, "copy").dropDuplicates(["copy"]), rules)
            storage.publish(
                spark, f"{ledger}/scan-{uuid.uuid4().hex}", entries.write.parquet
            )

        findings = read_ledger(spark, ledger).filter(F.size("findings") > 0)
        findings = findings.groupBy("blob_id").agg(_gathered("findings"))
        joined = lookup(manifest, findings, ["blob_id"], salt_by=path)
        return storage.materialize(
            joined.withColumn("findings", _current_findings(rules)), "secrets"
        )


def read_ledger(spark: SparkSession, ledger: str) -> DataFrame:
    """Read the ledger: one row per blob per run, with ``scanned`` rule versions and findings."""
    runs = [
        name for name in storage.children(spark, ledger) if name.startswith("scan-")
    ]
    return storage.read_folders(
        spark, StructType.fromDDL(_LEDGER_SCHEMA), [f"{ledger}/{r}" for r in runs]
    )


def redact_secrets(
    docs: DataFrame, ledger: str | None = None, rules: Sequence[SecretRule] = RULES
) -> DataFrame:
    """Return all documents with their secrets replaced by ``PLACEHOLDER``.

    Overlapping or adjacent findings share one placeholder. Texts without findings, including nulls,
    are unchanged. In redacted texts, invalid UTF-8 bytes become U+FFFD.
    """
    flagged = scan_secrets(docs, ledger, rules).filter(F.size("findings") > 0)
    joined = join_results(docs, flagged.select(*KEY, "findings").distinct(), "left")
    text = F.col("row.text")
    findings = F.col("findings")
    return with_new_text(
        joined, F.when(findings.isNull(), text).otherwise(_redact(text, findings))
    )


def secret_findings(
    spark: SparkSession, data_dir: str, ledger: str | None = None
) -> DataFrame:
    """Return each document's findings as ``kind:start:end``, plus base-rule counts and digest."""
    base_kinds = [rule.kind for rule in BASE_RULES]

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("findings", lambda finding: finding.kind.isin(*kinds))

    def format_spans(findings: Column) -> Column:
        spans = F.transform(
            findings, lambda f: F.concat_ws(":", f.kind, f.start, f.end)
        )
        return F.array_join(spans, ",")

    return scan_secrets(read_table(spark, data_dir), ledger).select(
        "doc_id",
        *[
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ],
        F.sha2(format_spans(filter_by_kind(*base_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("findings")).alias("spans"),
    )


def _gathered(array_col: str) -> Column:
    """Concatenate ``array_col`` across a blob's ledger rows.

    Groups stay small because a blob gains a row only when a run has a new rule version for it.
    """
    return F.flatten(F.collect_list(array_col)).alias(array_col)


def _scan(blobs: DataFrame, rules: Sequence[SecretRule]) -> DataFrame:
    """Scan blobs and return ledger rows. End offsets are a running sum of gap and match lengths."""
    matches = F.posexplode_outer(F.concat(*map(_find_matches, rules))).alias(
        "number", "match"
    )
    running_window = (
        Window.partitionBy("copy", "rule_version")
        .orderBy("number")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    finding = F.struct(
        "rule_version", (F.col("end") - F.col("length")).alias("start"), "end"
    )
    return (
        blobs.select("copy", "scanned", matches)
        .select("copy", "scanned", "number", "match.*")
        .withColumn("end", F.sum(F.col("gap") + F.col("length")).over(running_window))
        .groupBy("copy", "scanned")
        .agg(F.collect_list(F.when(F.col("counts"), finding)).alias("findings"))
        .select("copy.blob_id", "scanned", "findings")
    )


def _find_matches(rule: SecretRule) -> Column:
    """Return an array with one struct per match of ``rule``.

    Each struct holds the rule version, the length of the preceding ``gap``, the match ``length``,
    and ``counts``, which is true if the capture group meets ``min_length``.
    """
    text, pattern = F.col("text"), F.lit(rule.pattern)
    segments = F.arrays_zip(
        F.split(text, rule.pattern),
        F.regexp_extract_all(text, pattern, 0),
        F.regexp_extract_all(text, pattern, rule.group),
    )
    matches = F.transform(
        F.filter(segments, lambda segment: segment["1"].isNotNull()),
        lambda segment: F.struct(
            F.lit(rule.version).alias("rule_version"),
            F.length(segment["0"]).alias("gap"),
            F.length(segment["1"]).alias("length"),
            (F.length(segment["2"]) >= rule.min_length).alias("counts"),
        ),
    )
    should_scan = F.array_contains("scanned", rule.version) & text.contains(rule.marker)
    return F.when(should_scan & text.rlike(rule.pattern), matches).otherwise(F.array())


def _current_findings(rules: Sequence[SecretRule]) -> Column:
    """Return the sorted, deduplicated ledger findings for the given rule versions.

    Concurrent runs may record the same finding. Duplicates are removed by comparing adjacent
    elements after sorting, because ``array_distinct`` would take quadratic time.
    """
    versions = F.lit([rule.version for rule in rules])
    kinds = F.lit([rule.kind for rule in rules])

    def with_rule_rank(finding: Column) -> Column:
        rank = F.array_position(versions, finding.rule_version).cast("int")
        return F.struct(
            finding.start.alias("start"), rank.alias("rank"), finding.end.alias("end")
        )

    def with_rule_kind(finding: Column) -> Column:
        kind = F.element_at(kinds, finding.rank)
        return F.struct(
            kind.alias("kind"), finding.start.alias("start"), finding.end.alias("end")
        )

    def deduplicate(ordered: Column) -> Column:
        return F.filter(
            ordered, lambda finding, i: ~finding.eqNullSafe(F.get(ordered, i - 1))
        )

    current = F.filter(
        F.transform("findings", with_rule_rank), lambda finding: finding.rank > 0
    )
    deduplicated = evaluate_once(F.sort_array(current), deduplicate)
    return F.coalesce(F.transform(deduplicated, with_rule_kind), F.array())


def _redact(text: Column, findings: Column) -> Column:
    """Replace the spans covered by ``findings`` with ``PLACEHOLDER``.

    Starts and ends are sorted independently, so the text to keep lies between each end and the next
    start. Slicing is done in UTF-32 for constant-time access by code point. The last gap extends to
    the byte length, because the code point count is too low for malformed UTF-8.
    """
    gaps = F.zip_with(
        F.array_prepend(F.sort_array(findings.end), 0),
        F.array_append(F.sort_array(findings.start), F.octet_length(text)),
        lambda start, end: F.struct(
            start.alias("start"), (end - start).alias("length")
        ),
    )
    valid_gaps = F.filter(
        gaps, lambda gap, i: (gap.length > 0) | (i == 0) | (i == F.size(findings))
    )

    def extract_gap(utf32: Column, gap: Column) -> Column:
        segment = F.substring(utf32, 4 * gap.start + 1, 4 * gap.length)
        # The decoder strips one leading BOM, so prepend one to preserve any BOM in the text.
        return F.decode(F.concat(F.lit(codecs.BOM_UTF32_BE), segment), "UTF-32")

    def join_gaps(utf32: Column) -> Column:
        return F.array_join(
            F.transform(valid_gaps, lambda gap: extract_gap(utf32, gap)), PLACEHOLDER
        )

    return evaluate_once(F.encode(text, "UTF-32"), join_gaps)
