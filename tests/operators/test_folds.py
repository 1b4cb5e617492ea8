"""Tests for keyed folds, checked against sequential Python loops."""

from graphlib import CycleError
from random import Random

import pytest

from quireflow.operators.folds import fold_by_key, fold_transitions

TRANSITIONS = {"new": ["a", "b"], "a": ["b", "end"], "b": ["c"], "c": ["end"]}


def test_fold_transitions_matches_sequential_reference(spark, slicing):
    rng = Random(2)
    targets = ["a", "b", "c", "end", "new", None]
    weights = [3, 3, 1, 1, 10, 10]
    rows = [
        (rng.choice([0, rng.randrange(60)]), tick, rng.choices(targets, weights)[0])
        for tick in range(1500)
    ]
    expected = {key: ("new", None, 0, 0) for key, _, _ in rows}
    for key, tick, target in rows:
        state, last_transition_tick, accepted, rejected = expected[key]
        if target in TRANSITIONS.get(state, ()):
            expected[key] = (target, tick, accepted + 1, rejected)
        else:
            expected[key] = (state, last_transition_tick, accepted, rejected + 1)

    df = spark.createDataFrame(rows, "key int, tick int, target string")
    folded_df = fold_transitions(
        df, "key", ["tick"], "target", "new", TRANSITIONS
    ).selectExpr(
        "key",
        "nvl(last_move.target, 'new')",
        "last_move.tick",
        "accepted_count",
        "rejected_count",
    )
    assert {row[0]: row[1:] for row in folded_df.collect()} == expected
    assert {accepted for _, _, accepted, _ in expected.values()} >= {1, 2, 3}


def test_rejects_cyclic_transitions(spark):
    with pytest.raises(CycleError):
        fold_transitions(
            spark.range(1), "id", ["id"], "id", "on", {"on": ["off"], "off": ["on"]}
        )


def test_fold_by_key_preserves_custom_state_across_arrow_batches(spark, configure):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 7)

    def toggle_item(state: frozenset, item: int) -> tuple[frozenset, tuple]:
        return state ^ {item}, (sorted(state ^ {item}),)

    df = spark.range(200).selectExpr(
        "nullif(id % 3, 0) AS key", "-id AS turn", "id * id % 5 AS item"
    )
    folded_df = fold_by_key(
        df, ["key"], ["turn"], ["item"], frozenset, toggle_item, "held array<int>"
    )
    states = {}
    for row in sorted(folded_df.collect(), key=lambda row: row.turn):
        states[row.key], (expected,) = toggle_item(
            states.get(row.key, frozenset()), row.item
        )
        assert row.held == expected
    assert len(states) == 3
