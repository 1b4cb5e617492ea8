"""Tests for quality metrics and boilerplate removal against a pure-Python reference."""

import re
from collections import Counter, defaultdict

from quireflow.llm.quality_rules import (
    QualityRules,
    assess_quality,
    clean_documents,
    quality_verdicts,
)
from tests.llm.corpora import (
    assert_same_rows,
    documents,
    replace_words,
    edge_case_rows,
    random_text,
    load_sample_rows,
    write_documents,
    to_tuples,
)


def normalize_line(line: str) -> str:
    return re.sub(r"[\t-\r -@\[-`{-~]", "", line.lower())


def reference_verdicts(rows: list[tuple]) -> list[tuple]:
    texts_by_host_line = defaultdict(set)
    texts_by_host = defaultdict(set)
    for _, text, host in rows:
        texts_by_host[host].add(text or "")
        for line in (text or "").split("\n"):
            texts_by_host_line[host, normalize_line(line)].add(text)

    verdicts = []
    for doc_id, text, host in rows:
        words, lines = (text or "").encode().split(), (text or "").split("\n")
        nonblank_lines = [line for line in lines if line.encode().split()]
        ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
        ngram_counts = Counter(ngrams)
        n_repeated_words = len(
            {
                n + k
                for n, ngram in enumerate(ngrams)
                if ngram_counts[ngram] > 1
                for k in range(8)
            }
        )
        max_doc_freq = max(4, len(texts_by_host[host]) / 100)
        removed_lines = [
            x
            for x in lines
            if normalize_line(x)
            and len(texts_by_host_line[host, normalize_line(x)]) > max_doc_freq
        ]
        n_removed_words = sum(len(line.encode().split()) for line in removed_lines)
        failed = len(words) < 20 or 100 * n_repeated_words > 30 * len(words)
        is_kept = (
            not failed
            and len(words) - n_removed_words >= 20
            and 2 * n_removed_words <= len(words)
        )
        n_word_chars = sum(len(word.decode()) for word in words)
        n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
        metrics = (
            len(words),
            n_word_chars,
            n_symbols,
            len(nonblank_lines) - len(set(nonblank_lines)),
            n_repeated_words,
        )
        verdicts.append(
            (doc_id, *metrics, failed, is_kept, len(removed_lines), n_removed_words)
        )
    return verdicts


def test_quality_verdicts_match_reference_on_sample_and_edge_cases(
    spark, sample_data, tmp_path, slicing
):
    eight_words = random_text(1, 8)
    texts = [
        random_text(2, 19),
        random_text(2, 20),
        f"{random_text(3, 9)} {random_text(4, 42)} {random_text(3, 9)}",
        f"{random_text(3, 9)} {random_text(4, 41)} {random_text(3, 9)}",
        eight_words,
        eight_words,
        "a " * 8,
        "a " * 9,
        "x\nx\n\n\n \n \nx \nX\nx\r\nx\n",
        "\n",
        "<a> #*$%&| é😀",
    ]
    rows = [(5000 + i, text, "edge") for i, text in enumerate(texts)]
    rows += [
        (6000 + n, f"{random_text(n, 10 + n % 30)}\nHome | About us", "hot")
        for n in range(700)
    ]
    rows += load_sample_rows(sample_data / "sf0.01") + edge_case_rows()
    assert_same_rows(
        quality_verdicts(spark, write_documents(tmp_path, rows)),
        reference_verdicts(rows),
    )


def test_boilerplate_removal_is_scoped_per_host(spark):
    def make_page(doc_id: int, n_words: int, host: str | None) -> tuple:
        footer = f"© {2000 + doc_id} Made-Up Press{'!' * doc_id}"
        return (
            doc_id,
            f"{footer.upper()}\n{random_text(doc_id, n_words)}\n---\n{footer}",
            host,
        )

    boilerplate_pages = [make_page(doc_id, 30, None) for doc_id in range(4)]
    short_page = make_page(4, 18, None)
    other_host_pages = [make_page(doc_id, 30, "b") for doc_id in range(5, 9)]
    duplicates = [(doc_id, random_text(99, 30), "c") for doc_id in [*range(10, 20), 10]]
    docs = documents(
        spark,
        [
            *boilerplate_pages,
            short_page,
            *other_host_pages,
            *duplicates,
            (30, None),
            (31, ""),
        ],
    )
    cleaned = clean_documents(docs)

    assert cleaned.columns == docs.columns
    expected = (
        [(doc_id, f"{random_text(doc_id, 30)}\n---") for doc_id in range(4)]
        + other_host_pages
        + duplicates
    )
    assert_same_rows(
        cleaned.select("doc_id", "text", "n_chars", "kept"),
        [(doc_id, text, len(text), "mine") for doc_id, text, *_ in expected],
    )


def test_boilerplate_must_also_exceed_host_percent_threshold(spark):
    def make_text(doc_id: int) -> str:
        return "\n".join(
            [random_text(doc_id, 25), "in six" * (doc_id < 6), "in five" * (doc_id < 5)]
        )

    docs = documents(spark, [(doc_id, make_text(doc_id)) for doc_id in range(50)])
    assessed = assess_quality(
        docs, QualityRules(max_line_documents=2, max_line_percent=10)
    )
    removed = dict(to_tuples(assessed.select("doc_id", "removed_lines")))
    assert removed == {doc_id: [1] if doc_id < 6 else [] for doc_id in range(50)}


def test_removes_same_boilerplate_from_small_and_large_hosts(spark, slicing):
    footer = random_text(7000, 25)
    rare_line = random_text(7001, 13)
    texts = [f"{random_text(seed, 60)}\n{footer}\n{rare_line}" for seed in range(4)]
    texts += [f"{random_text(4, 2)}\n{footer}"]
    texts += [f"{random_text(seed, 30)}\nAccept our cookies" for seed in range(5, 10)]
    texts += [random_text(seed, 25) for seed in range(10, 3000)]
    rows = [(n, texts[n], "small") for n in range(20)]
    rows += [(10_000 + n, text, "hot") for n, text in enumerate(texts)]

    assessed = assess_quality(documents(spark, rows)).filter(
        "n_removed_words > 0 OR NOT kept"
    )
    assert sorted(to_tuples(assessed.select("doc_id", "removed_lines", "kept"))) == [
        (id_offset + n, [1], n != 4) for id_offset in (0, 10_000) for n in range(10)
    ]


def test_preserves_incidental_repeats_and_near_duplicate_bodies_on_large_host(spark):
    heading = random_text(7000, 12)
    body = random_text(7001, 200)
    footer = random_text(7002, 9)
    near_duplicates = [
        f"{heading}\n{replace_words(body, seed, 3)}" for seed in range(30)
    ]
    pages = [f"{random_text(seed, 30)}\nThank you." for seed in range(6)]
    unique_texts = [random_text(seed, 25) for seed in range(100, 4100)]
    templated = [
        f"{random_text(7003, 45)}\n{random_text(seed, 30)}" for seed in range(10, 16)
    ]
    texts = (
        [f"{text}\n{footer}" for text in near_duplicates + pages]
        + unique_texts
        + templated
    )

    cleaned = clean_documents(documents(spark, list(enumerate(texts))))
    assert_same_rows(
        cleaned.select("doc_id", "text"),
        list(enumerate(near_duplicates + pages + unique_texts)),
    )
