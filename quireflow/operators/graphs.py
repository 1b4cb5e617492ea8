"""Iterative graph algorithms over edges from ``source`` to ``target``.

Iterations use only joins and aggregations, so a node's edges are never collected in one place.
Results are checkpointed to shared scratch storage, so a lost executor costs at most one iteration.
"""

import math
from contextlib import ExitStack

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quireflow.operators.joins import lookup, repeated_lookups
from quireflow.operators.records import union_all
from quireflow.operators.skew import compute_task_count
from quireflow.storage import materialize, staged

WALK_STEPS_PER_PASS = 6

# A task emits one partial sum per target in each step, so larger tasks shuffle less data overall.
LINKS_PER_TASK = 2_000_000


def connected_components(edges: DataFrame) -> DataFrame:
    """Return the connected ``component`` of each ``node`` that has an edge to another node.

    Each node is contracted into the node with the lowest hash among itself and its neighbours, and
    this repeats on the contracted graph with a new hash. The node count falls by a constant factor
    per pass for any topology, so even a long chain takes logarithmically many passes (Boegeholz,
    Brand and Todor, "In-database connected component analysis", ICDE 2020).
    """
    mappings: list[DataFrame] = []
    edges = materialize(_normalize_edges(edges), "edges")
    while not edges.isEmpty():
        endpoints = F.array("source", "target")
        candidates = edges.select(
            F.explode(endpoints).alias("node"), endpoints.alias("ends")
        ).select("node", F.explode("ends").alias("component"))
        # The first pass ranks by raw id, which collapses a star centred on its lowest id at once.
        priority = (
            F.xxhash64("component", F.lit(len(mappings)))
            if mappings
            else F.col("component")
        )
        label = F.min_by("component", priority)
        mapping = materialize(
            candidates.groupBy("node").agg(label.alias("component")), "merges"
        )
        mappings.append(mapping)
        contracted = _relabel(_relabel(edges, "source", mapping), "target", mapping)
        edges = materialize(_normalize_edges(contracted), "edges")

    components = mappings.pop() if mappings else edges.toDF("node", "component")
    for mapping in reversed(mappings):
        components = _relabel(mapping, "component", components)
    return components


def _normalize_edges(edges: DataFrame) -> DataFrame:
    """Return deduplicated, undirected edges without self-loops."""
    non_loops = edges.filter(F.col("source") != F.col("target"))
    low = F.least("source", "target")
    high = F.greatest("source", "target")
    return non_loops.select(low.alias("source"), high.alias("target")).distinct()


def _relabel(df: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    mapping = labels.select(
        F.col("node").alias(column), F.col("component").alias("_label")
    )
    labelled = lookup(df, mapping, [column])
    return labelled.withColumn(column, F.coalesce("_label", column)).drop("_label")


def page_rank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 0.001
) -> DataFrame:
    """Compute each ``node``'s PageRank ``score``, its stationary probability in a random walk.

    With probability ``damping`` the walk follows an edge, chosen in proportion to ``weight``.
    Otherwise, and always from a dangling node, it teleports to a random node. Iteration continues
    until every score is guaranteed to be within the relative ``tolerance`` of its limit.
    """
    node_index, links = _index_graph(materialize(edges, "edges"), damping)
    nodes = node_index.select("node", "jumps")

    def propagate(scores: DataFrame, teleport: float, *extra: DataFrame) -> DataFrame:
        contribs = join_links(scores.select("node", "score")).select(
            F.col("target").alias("node"),
            (F.col("score") * F.col("share")).alias("score"),
        )
        terms = union_all(
            [contribs, nodes.select("node", F.lit(teleport).alias("score")), *extra]
        )
        return terms.groupBy("node").agg(
            *[F.sum(name).alias(name) for name in terms.columns[1:]]
        )

    scores = nodes.withColumn("score", F.lit(1.0))
    node_count, teleport = nodes.agg(F.count("*"), F.avg("jumps")).first()
    if not node_count:
        return node_index.select(F.col("name").alias("node"), F.lit(1.0).alias("score"))
    task_count = compute_task_count(links, links.count(), LINKS_PER_TASK)
    with (
        repeated_lookups(links, "node", ["target"], task_count) as join_links,
        ExitStack() as last_pass,
    ):
        while True:
            for _ in range(WALK_STEPS_PER_PASS - 1):
                scores = propagate(scores, teleport)
            # The last step reads its input twice, so stage it to avoid recomputing the whole pass.
            # That input and the previous pass's scores are released once the new scores are staged.
            with last_pass.pop_all(), staged(scores) as previous:
                scores = propagate(
                    previous, teleport, nodes, previous.toDF("node", "earlier")
                )
                scores = last_pass.enter_context(staged(scores))
            error, total_score, next_teleport = scores.agg(
                _error_bound(node_count, damping, teleport),
                F.sum("score"),
                F.avg(F.col("score") * F.col("jumps")),
            ).first()
            # Normalizing the scores to sum to 1 can double the error.
            if error <= tolerance / (2 + tolerance):
                normalized = scores.join(node_index, "node").select(
                    F.col("name").alias("node"),
                    (F.col("score") / total_score).alias("score"),
                )
                return materialize(normalized, "scores")
            # Matching teleport inflow to outflow conserves the total, which speeds up convergence.
            teleport = next_teleport


def _index_graph(edges: DataFrame, damping: float) -> tuple[DataFrame, DataFrame]:
    """Build the node and link tables with numeric ids, so iterations never shuffle node names."""
    endpoints = edges.select(
        F.posexplode(F.array("target", "source")).alias("is_source", "name"), "weight"
    )
    nodes = endpoints.groupBy("name").agg(
        (1 - damping * F.max("is_source")).alias("jumps"),
        F.sum(F.when(F.col("is_source") == 1, F.col("weight"))).alias("outgoing"),
    )
    # Materialize because the ids are nondeterministic and could change on recomputation.
    nodes = materialize(
        nodes.withColumn("node", F.monotonically_increasing_id()), "nodes"
    )
    targets = nodes.selectExpr("name AS target", "node AS target_node")
    sources = nodes.selectExpr("name AS source", "node", "outgoing")
    links = edges.select("source", "target", "weight")
    links = lookup(links, targets, ["target"], "inner", salt_by=["source"])
    links = materialize(
        links.selectExpr("source", "target_node AS target", "weight"), "links"
    )
    links = lookup(links, sources, ["source"], "inner", salt_by=["target"])
    transition_prob = (damping * F.col("weight") / F.col("outgoing")).alias("share")
    return nodes, materialize(links.select("node", "target", transition_prob), "links")


def _error_bound(node_count: int, damping: float, teleport: float) -> Column:
    """Return an aggregate that bounds the relative error of every score after a step.

    The fixed point solves ``x = teleport + A x``, and the error is the last step's delta propagated
    through all later steps. A uniform delta of ``e * teleport`` therefore sums to ``e * x``. A delta
    of ``e * x`` adds at most that much per step, until damping reduces the total mass below a single
    ``teleport``. Splitting the error budget evenly between the two means hubs need not converge to
    the absolute precision of the lowest-scoring node.
    """
    steps = math.log(node_count / (1 - damping), 1 / damping) + 1 + 1 / (1 - damping)
    delta = F.abs(F.col("score") - F.col("earlier"))
    return F.max(2 * delta / (teleport + F.col("score") / steps))
