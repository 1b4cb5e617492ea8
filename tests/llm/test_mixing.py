"""Tests that source mixing meets its targets, respects epoch caps and is deterministic."""

import math
import random
from collections import Counter, defaultdict
from fractions import Fraction

import pytest

from quireflow.llm.mixing import (
    Mixture,
    mix_documents,
    plan_mix,
    source_mix,
    source_targets,
)
from tests.helpers import FORCE_SKEW_SPLIT_SETTINGS, session_settings
from tests.llm.corpora import (
    assert_same_rows,
    documents,
    edge_case_rows,
    random_text,
    load_sample_rows,
    write_documents,
    to_tuples,
)
from tests.plans import get_plan_text


def reference_allocations(
    sizes: dict, weights: dict, budget: Fraction, max_epochs: int = 3
) -> dict:
    targets = {}
    while remaining := [
        source for source in sizes if source not in targets and weights.get(source)
    ]:
        scale = (budget - sum(targets.values())) / sum(
            weights[source] for source in remaining
        )
        capped = [
            source
            for source in remaining
            if scale * weights[source] > max_epochs * sizes[source]
        ]
        targets |= {
            s: min(scale * weights[s], max_epochs * sizes[s])
            for s in capped or remaining
        }
    return {source: float(targets.get(source, 0)) for source in sizes}


def skewed_rows() -> list[tuple]:
    rng = random.Random(0)
    sources = ["hot"] * 400 + ["B", "a", "é", "\uffff", "😀", None] * 25 + ["A"]
    return [
        (n, random_text(n, int(rng.paretovariate(1.5) * 9)), s)
        for n, s in enumerate(sources, 2000)
    ]


def test_each_source_is_within_one_document_of_target(spark, sample_data, tmp_path):
    rows = (
        load_sample_rows(sample_data / "sf0.01")
        + skewed_rows()
        + edge_case_rows()
        + [(1, "", "wordless")]
    )
    sizes = Counter()
    for _, text, source in rows:
        sizes[source] += len((text or "").encode().split())
    sorted_sources = [*sorted(sizes.keys() - {None}), None]
    weights = {source: (5, 2, 1)[i % 3] for i, source in enumerate(sorted_sources)}
    targets = reference_allocations(sizes, weights, Fraction(sizes.total()))
    assert any(0 < targets[source] == 3 * sizes[source] for source in sizes)

    result = source_mix(spark, write_documents(tmp_path, rows))
    by_source = defaultdict(list)
    assert_same_rows(
        result.select("doc_id", "size", "source_size"),
        [
            (n, len((text or "").encode().split()), sizes[source])
            for n, text, source in rows
        ],
    )
    for row in result.collect():
        by_source[row.source].append(row)
        sampling_rate = row.target / row.source_size if row.size else 0
        assert row.target == pytest.approx(targets[row.source])
        assert (
            math.floor(sampling_rate) <= row.copies <= min(math.ceil(sampling_rate), 3)
        )
        assert row.taken == row.copies * row.size
    for source, group in by_source.items():
        assert abs(sum(row.taken for row in group) - targets[source]) <= max(
            row.size for row in group
        )


def test_mix_is_independent_of_partitioning_and_row_order(spark, configure, slicing):
    rows = skewed_rows() + edge_case_rows()
    expected_copies = Counter()
    for doc_id, count in to_tuples(
        plan_mix(documents(spark, rows)).select("doc_id", "copies")
    ):
        expected_copies[doc_id, "mine"] += count

    configure("spark.sql.shuffle.partitions", 13)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    docs = documents(spark, rows[::-1]).repartition(5)
    mixed = mix_documents(docs)
    assert mixed.columns == docs.columns
    assert get_plan_text(mixed).count("Exchange hashpartitioning(key") == 2
    assert "hashpartitioning(cast" not in get_plan_text(mixed)
    assert Counter(to_tuples(mixed.select("doc_id", "copies"))) == +expected_copies


def test_sample_of_identical_documents_meets_budget_and_varies_by_seed(spark):
    docs = documents(spark, [(doc_id, "two words") for doc_id in range(1000)])
    plans = [plan_mix(docs, Mixture(budget=0.25, seed=seed)) for seed in (1, 2)]
    first, second = (
        set(to_tuples(plan.filter("copies > 0").select("doc_id"))) for plan in plans
    )
    assert len(first) == len(second) == 250
    assert len(first & second) < 100


@pytest.mark.parametrize("budget", [0.5, 2, 10])
def test_targets_respect_named_weights_and_budget(spark, budget):
    sizes = {"a": 10, "b": 100, "c": 1000, None: 500, "unnamed": 70}
    weights = {"a": 4, "b": 3, "c": 1, None: 2}
    sources = spark.createDataFrame(
        list(sizes.items()), "source string, source_size bigint"
    )
    targets = source_targets(sources, Mixture(weights, budget)).select(
        "source", "target"
    )
    expected = reference_allocations(
        sizes, weights, Fraction(budget) * sum(sizes.values())
    )
    assert dict(to_tuples(targets)) == pytest.approx(expected)


def test_targets_for_many_sources_are_unchanged_by_skew_splitting(spark):
    rng = random.Random(1)
    mixture = Mixture((0.7, 0, 0.2, 0.1))
    names = [*sorted(f"{rng.choice('aBé😀')}{n}.test" for n in range(3000)), None]
    sizes = {name: int(rng.paretovariate(1.2) * 20) - 20 for name in names}
    weights = {name: Fraction(mixture.weights[i % 4]) for i, name in enumerate(names)}
    sources = spark.createDataFrame(
        list(sizes.items()), "source string, source_size bigint"
    )

    def collect_targets(df) -> dict:
        return dict(to_tuples(source_targets(df, mixture).select("source", "target")))

    baseline = collect_targets(sources)
    assert baseline == pytest.approx(
        reference_allocations(sizes, weights, Fraction(sum(sizes.values())))
    )
    with session_settings(spark, FORCE_SKEW_SPLIT_SETTINGS):
        assert collect_targets(sources.repartition(5)) == baseline
        assert collect_targets(sources.limit(0)) == {}


def test_rejects_negative_weights():
    with pytest.raises(ValueError, match="negative"):
        Mixture({"a": -1})
