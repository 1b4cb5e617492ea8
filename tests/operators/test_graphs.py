"""Tests for connected components and PageRank, checked against exact solutions."""

from collections import defaultdict
from itertools import pairwise
from random import Random

import pytest

from quireflow.operators import graphs
from quireflow.operators.graphs import connected_components, page_rank
from quireflow.storage import staged
from tests.compare import solve_exact_ranks
from tests.plans import get_plan_text


def test_connected_components_handles_long_chain_star_and_edge_cases(spark):
    chain = list(pairwise(range(400)))
    star = [(-1, leaf) for leaf in range(1000, 1500)]
    edge_cases = [(2**62, -(2**62)), (-(2**62), 2**62), (7000, 7000)]
    edges_df = spark.createDataFrame(
        chain + star + edge_cases, "source bigint, target bigint"
    )

    nodes_by_component = defaultdict(list)
    for node, component in connected_components(edges_df).collect():
        nodes_by_component[component].append(node)
    expected = [[-(2**62), 2**62], [-1, *range(1000, 1500)], list(range(400))]
    assert sorted(map(sorted, nodes_by_component.values())) == expected


def test_page_rank_with_salted_high_degree_node(spark, slicing):
    edges = [(0, leaf, leaf % 4 + 1) for leaf in range(1, 300)]
    edges += [(leaf, leaf // 2 + 300, 1) for leaf in range(1, 300)]
    ranks_df = page_rank(
        spark.createDataFrame(edges, "source int, target int, weight int")
    )
    assert dict(ranks_df.collect()) == pytest.approx(
        solve_exact_ranks(edges), rel=0.001
    )


def test_page_rank_with_hub_dangling_nodes_and_rank_sink(spark):
    rng = Random(3)
    pairs = {
        (rng.randrange(40), rng.choice([0, rng.randrange(60)])) for _ in range(200)
    }
    rank_sink = {(1, 100), (100, 101), (101, 100)}
    edges = [(*pair, rng.randint(1, 5)) for pair in sorted(pairs | rank_sink)]

    ranks_df = page_rank(
        spark.createDataFrame(edges, "source int, target int, weight int")
    )
    scores = dict(ranks_df.collect())
    assert scores == pytest.approx(solve_exact_ranks(edges), rel=0.001)
    assert sum(scores.values()) == pytest.approx(1)


def test_page_rank_bounds_joins_per_pass_and_uses_integer_node_ids(
    spark, slicing, monkeypatch
):
    passes = []

    def spy_staged(scores_df):
        passes.append(
            (
                dict(scores_df.dtypes)["node"],
                get_plan_text(scores_df).count("SortMergeJoin"),
            )
        )
        return staged(scores_df)

    monkeypatch.setattr(graphs, "staged", spy_staged)
    edges = [
        (f"book{a}", f"book{b}", a * b % 5 + 1) for a in range(12) for b in range(14)
    ]
    ranks_df = page_rank(
        spark.createDataFrame(edges, "source string, target string, weight int")
    )
    assert dict(ranks_df.collect()) == pytest.approx(
        solve_exact_ranks(edges), rel=0.001
    )
    assert 0 < max(join_count for _, join_count in passes) <= graphs.WALK_STEPS_PER_PASS
    assert {node_type for node_type, _ in passes} == {"bigint"}
