"""Tests for secret detection offsets, incremental scanning and redaction."""

import re
import shutil
from hashlib import sha256

from pyspark.sql import functions as F

from quireflow.llm import secret_scan
from quireflow.llm.secret_scan import BASE_RULES, PLACEHOLDER, RULES, SecretRule
from tests.llm.corpora import (
    assert_same_rows,
    documents,
    edge_case_rows,
    load_sample_rows,
    write_documents,
    to_tuples,
)

# All credentials in this file are fake test values.
HEX = "0123456789abcdef" * 2
ACCESS = "AKIA" + "MADEUP00" * 2
TEXTS = [
    f'😀é token = "{HEX}" and {ACCESS}, again {ACCESS}',
    f"{ACCESS[:-1]} {HEX[:23]} {HEX[:24]} {HEX.upper()} AKIA{'1' * 24}",
    "token=token: shadowed PassWord':'12345 API_KEY :123456 apikey=a+b/c_d.e=f-g",
    "to\u212aen=notakeyword \u017fecret=notakeyword secret\t=tabbed secret=\nnewline",
    "-----BEGIN MADE UP PRIVATE KEY-----\nbWFkZSB1cA==\n-----END MADE UP PRIVATE KEY----- after",
    f"ghp_{'Z' * 36} xoxb-{'Z' * 12} eyJ{'Z' * 9}.eyJ{'Z' * 9}.{'Z' * 9} ftp://me:madeup@host.test",
    f"é {HEX} " * 3000,
    HEX,
]
BASE_PATTERNS = {
    "assign": "(?ai)(password|passwd|secret|token|api_?key)"
    r"""["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
    "access": "AKIA[A-Z0-9]+",
    "hex": "[0-9a-f]+",
}


def reference_spans(text: str) -> list[tuple]:
    length_constraints = {"assign": (2, 6), "access": (0, 20), "hex": (0, 24)}
    matches = [
        (match.start(), rank, match.end(), rule.kind)
        for rank, rule in enumerate(RULES)
        for group, min_length in [length_constraints.get(rule.kind, (0, 1))]
        for match in re.finditer(BASE_PATTERNS.get(rule.kind, rule.pattern), text)
        if len(match[group]) >= min_length
    ]
    return [(kind, start, end) for start, _, end, kind in sorted(matches)]


def test_secret_findings_match_reference_on_sample_and_edge_cases(
    spark, sample_data, tmp_path, slicing
):
    rows = [
        *load_sample_rows(sample_data / "sf0.01"),
        *edge_case_rows(),
        *enumerate(TEXTS, 5000),
    ]
    rows += [(i // 2, TEXTS[0]) for i in range(600)] + [(None, HEX)]
    expected = []
    for doc_id, text, *_ in rows:
        spans = [
            f"{kind}:{start}:{end}" for kind, start, end in reference_spans(text or "")
        ]
        base_spans = [span for span in spans if span.partition(":")[0] in BASE_PATTERNS]
        counts = [
            sum(span.startswith(kind) for span in base_spans) for kind in BASE_PATTERNS
        ]
        expected.append(
            (
                doc_id,
                *counts,
                sha256(",".join(base_spans).encode()).hexdigest(),
                ",".join(spans),
            )
        )
    assert {kind for text in TEXTS for kind, _, _ in reference_spans(text)} == {
        r.kind for r in RULES
    }
    assert_same_rows(
        secret_scan.secret_findings(spark, write_documents(tmp_path, rows)), expected
    )


def test_scans_only_new_blobs_and_rule_versions(spark, tmp_path):
    ledger_path = str(tmp_path / "ledger")
    history = []

    def scan(rules, *commits) -> tuple[int, dict]:
        history.extend(commits)
        versions = spark.createDataFrame(
            history, "file string, commit int, text string"
        ).coalesce(1)
        result = secret_scan.scan_secrets(
            versions, ledger_path, rules, path=["file", "commit"]
        )
        n_scanned_pairs = (
            secret_scan.read_ledger(spark, ledger_path)
            .agg(F.sum(F.size("scanned")))
            .first()[0]
        )
        rows = to_tuples(result.select("file", "commit", "findings.kind"))
        return n_scanned_pairs, {
            (file, commit): kinds for file, commit, kinds in rows if kinds
        }

    first_commit = [("a", 1, HEX), ("copy of a", 1, HEX), ("b", 1, "pin 1234")]
    expected = {("a", 1): ["hex"], ("copy of a", 1): ["hex"]}
    assert scan(BASE_RULES, *first_commit) == (2 * 3, expected)
    expected["moved", 2] = ["hex"]
    assert scan(BASE_RULES, ("moved", 2, HEX)) == (2 * 3, expected)

    rules_with_pin = [*BASE_RULES, SecretRule("pin", r"pin \d{4}")]
    assert scan(rules_with_pin, ("a", 3, "cleaned")) == (
        3 * 4,
        expected | {("b", 1): ["pin"]},
    )
    rules_with_longer_pin = [*BASE_RULES, SecretRule("pin", r"pin \d{6}")]
    assert scan(rules_with_longer_pin) == (3 * 5, expected)


def test_deduplicates_findings_recorded_by_concurrent_runs(spark, tmp_path):
    docs = documents(spark, [(1, TEXTS[0])])
    expected = to_tuples(secret_scan.scan_secrets(docs, str(tmp_path)))
    shutil.copytree(next(tmp_path.glob("scan-*")), tmp_path / "scan-meanwhile")
    assert to_tuples(secret_scan.scan_secrets(docs, str(tmp_path))) == expected


def test_redacts_exactly_the_matched_spans(spark):
    def reference_redact(text: str | None) -> str | None:
        chars = list(text or "")
        for _, start, end in reference_spans(text or ""):
            chars[start:end] = "\1" * (end - start)
        return text and re.sub("\1+", PLACEHOLDER, "".join(chars))

    rows = [
        *enumerate(TEXTS),
        (0, TEXTS[0]),
        (0, TEXTS[1]),
        (None, HEX + ACCESS),
        *edge_case_rows(),
    ]
    docs = documents(spark, rows)
    result = secret_scan.redact_secrets(docs)
    assert result.columns == docs.columns
    expected = [(doc_id, reference_redact(text)) for doc_id, text, *_ in rows]
    assert_same_rows(
        result.select("doc_id", "text", "n_chars", "findings"),
        [
            (doc_id, text, None if text is None else len(text), "mine")
            for doc_id, text in expected
        ],
    )


def test_redaction_handles_key_dumps_and_byte_order_marks(spark):
    templates = ["é😀 {0}\n" * 100_000, "\ufeff{0}\ufeff\ufeff {0}\ufffe\x00"]
    docs = documents(spark, [(n, text.format(HEX)) for n, text in enumerate(templates)])
    expected = [(n, text.format(PLACEHOLDER)) for n, text in enumerate(templates)]
    assert_same_rows(
        secret_scan.redact_secrets(docs).select("doc_id", "text"), expected
    )


def test_invalid_utf8_does_not_shift_redaction_offsets(spark):
    # Deliberately invalid UTF-8: each lead byte is missing its three continuation bytes.
    text = F.lit(b"\xf0 \xf0 \xf0 " + HEX.encode() + b" stays").cast("string")
    docs = spark.range(1).select(F.col("id").alias("doc_id"), text.alias("text"))
    assert (
        secret_scan.redact_secrets(docs).first().text
        == "\ufffd " * 3 + f"{PLACEHOLDER} stays"
    )


def test_fully_redacts_private_keys_and_url_credentials_of_any_length(spark):
    # The private keys and URL credentials are fake test values.
    begin = "-----BEGIN MADE UP PRIVATE KEY-----"
    end = "-----END MADE UP PRIVATE KEY-----"
    line = "bWFkZSB1cC+/" * 5
    headers = "Proc-Type: 4,ENCRYPTED\nDEK-Info: MADE-UP-CBC,00FF\n"
    body = f"\n{line}" * 20_000
    cases = [
        ("before {} after", f"{begin}\n{headers}{body}\n{end}"),
        ("{} after", f"{begin}{'-x' * 100_000}\n------\n{end}"),
        ("{}\n\nThese words stay.", f"{begin}\n{headers}{body}\ndXA="),
        ("cut off: {}", f"{begin}\r\n  {line}\r\n  bWF"),
        ('["{}", "these words stay"]', f"{begin}\\n{line}\\n{line}"),
        ('pem = "{}";', f'{begin}\\n" +\n  "{line}\\n" +\n  "{line}'),
        ("// {}\n// these words stay", f"{begin}\n// {line}\n// {line}"),
        ("{} and these words stay", f"{begin} {line} {line} dXA="),
        ("{}\nThese words stay.\n{}", f"{begin}\n{line}", f"{begin}\n{line}\n{end}"),
        ("{0} starts a key. " * 20_000, begin),
        ("https://{}@index.test/simple", f"me:{'Z' * 5000}"),
        ("https://{}@index.test/simple", f"{'Z' * 5000}:madeup"),
        (f"https://host.test:{'Z' * 100_000}/me@there",),
    ]
    rows = [(n, text.format(*secrets)) for n, (text, *secrets) in enumerate(cases)]
    expected = [
        (n, text.format(PLACEHOLDER, PLACEHOLDER)) for n, (text, *_) in enumerate(cases)
    ]
    redacted = secret_scan.redact_secrets(documents(spark, rows))
    assert_same_rows(redacted.select("doc_id", "text"), expected)
