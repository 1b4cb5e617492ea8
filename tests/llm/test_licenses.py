"""Tests that the filtered license join finds the same blocks as brute-force template matching."""

import random
import re
from fractions import Fraction
from itertools import pairwise

import pytest

from quireflow.llm.license_notices import PHRASES, TEMPLATES, Template
from quireflow.llm.licenses import BLOCK_END, license_labels, scan_licenses
from tests.llm.corpora import (
    assert_same_rows,
    documents,
    edge_case_rows,
    load_sample_rows,
    write_documents,
    to_tuples,
)


def words_of(text: str) -> list[bytes]:
    return re.findall(rb"[0-9a-z\x80-\xff]+", text.encode().lower())


def brute_force_matches(
    text: str, templates: list[Template], threshold: Fraction
) -> list[tuple]:
    template_sets = [set(pairwise(words_of(template.text))) for template in templates]
    block_sets = [set(pairwise(words_of(block))) for block in re.split(BLOCK_END, text)]
    return [
        (
            block_idx,
            template_idx,
            len(block_bigrams & template_bigrams) / len(template_bigrams),
        )
        for block_idx, block_bigrams in enumerate(block_sets)
        for template_idx, template_bigrams in enumerate(template_sets)
        if len(block_bigrams & template_bigrams) * threshold.denominator
        >= len(template_bigrams) * threshold.numerator
    ]


def test_license_labels_match_reference_on_sample_and_edge_cases(
    spark, sample_data, tmp_path
):
    texts = [
        "CC-BY",
        "cc cc by by cc.\nby",
        "ALL\n\nrights, reserved",
        "écc by cc byé cc",
    ]
    texts.append("cc by " * 9000)
    rows = [
        *load_sample_rows(sample_data / "sf0.01"),
        *edge_case_rows(),
        *enumerate(texts, 5000),
        (5000, "CC-BY"),
    ]
    expected = []
    for doc_id, text, *_ in rows:
        words = words_of(text or "")
        phrase_hits = [
            (start, label)
            for phrase, label in zip(map(words_of, PHRASES), PHRASES.values())
            for start, word in enumerate(words)
            if word == phrase[0] and words[start : start + len(phrase)] == phrase
        ]
        starts = [start for start, _ in phrase_hits]
        labels = sorted({label for _, label in phrase_hits})
        start_bounds = min(starts, default=None), max(starts, default=None)
        matches = brute_force_matches(text or "", TEMPLATES, Fraction(4, 5))
        score = max((containment for *_, containment in matches), default=0.0)
        expected.append(
            (
                doc_id,
                len(words),
                len(phrase_hits),
                *start_bounds,
                ",".join(labels),
                score,
            )
        )

    result = license_labels(spark, write_documents(tmp_path, rows))
    assert_same_rows(result.drop("labels"), expected)
    for base_labels, labels in to_tuples(
        result.filter("n_base > 0").select("base_labels", "labels")
    ):
        assert set(base_labels.split(",")) <= set(labels.split(","))


@pytest.mark.parametrize("threshold", [Fraction(1, 2), Fraction(4, 5), Fraction(1)])
def test_candidate_filters_have_no_false_negatives(spark, threshold):
    rng = random.Random(0)

    def generate_text(n_words: int) -> str:
        return " ".join(rng.choices("abcde", [9, 5, 3, 2, 1], k=n_words))

    templates = [Template(f"t{i}", "all", generate_text(3 + i)) for i in range(15)]
    texts = [
        ".\n".join(generate_text(rng.randint(0, 30)) for _ in range(3))
        for _ in range(150)
    ]
    result = scan_licenses(
        documents(spark, list(enumerate(texts))), templates, float(threshold), {}
    )
    matches = result.selectExpr("doc_id", "inline(matches)").drop("label", "best")
    expected = [
        (n, *m)
        for n, text in enumerate(texts)
        for m in brute_force_matches(text, templates, threshold)
    ]
    assert len(expected) > 100
    assert_same_rows(matches, expected)


def test_notices_are_labeled_with_closest_license_variant(spark):
    expected = {
        "Licensed under CC BY-NC 4.0.": ["cc-by", "cc-by-nc"],
        "Licensed under CC BY-NC-SA 4.0.": ["cc-by", "cc-by-nc-sa"],
        " * under the terms of the GNU Lesser\n * General Public License": [
            "gpl",
            "lgpl",
        ],
        "Licensed under the Apache License, Version 2.0 or released under the MIT license": [
            "apache",
            "mit",
        ],
        "The MIT team released the license under the door.": [],
        "Released under the\n\nMIT License": [],
    }
    result = scan_licenses(documents(spark, list(enumerate(expected))))
    assert dict(to_tuples(result.select("doc_id", "labels"))) == dict(
        enumerate(expected.values())
    )


def test_handles_empty_input_and_rejects_single_word_templates(spark):
    assert scan_licenses(documents(spark, [])).collect() == []
    with pytest.raises(ValueError, match="two words"):
        scan_licenses(documents(spark, []), [Template("x", "x", "word")])
