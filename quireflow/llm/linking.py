"""Compute verified links and connected components from blocking keys without materializing pairs.

Items that share a key are candidates. The smallest is the key's *leader*, and all keys with the
same leader form one *block*, so near-duplicates sharing hundreds of keys are shuffled only a few
times. A block is split into partitions of bounded size, and each pair of partitions is a *tile*:
one task's unit of work. A pair of items is verified only in the first block containing both, so
each link is counted once. A tile emits one row per linked item, however many links it finds.

Members of an oversized block are first compared with its leader. Those within half the distance
threshold form a *clique*: by the triangle inequality they all link to each other, so their links
are counted without pairwise comparison. A tight cluster of near-duplicates thus has linear cost.
"""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quireflow.llm.arrays import flatten_lists, offsets_to_row_indices
from quireflow.operators.graphs import connected_components
from quireflow.operators.joins import lookup
from quireflow.storage import materialize, empty_dataframe, staged, workspace

# Approximate upper limits on the items and payload values in one partition of a block.
PART_ITEMS = 1024
VALUES_PER_PARTITION = 1 << 20
# A block is oversized if more than this many items have it as their first block.
CROWD_ITEMS = 256
# Blocks of up to TINY_ITEMS items may be packed together, at about PACK_ITEMS items per tile.
TINY_ITEMS, PACK_ITEMS = 8, 96

_LINKS_SCHEMA = "item bigint, root bigint, links bigint"

Verifier = Callable[[pa.Array, pa.Array, np.ndarray], np.ndarray]
Stage = Callable[[DataFrame], DataFrame]


class SimilarityMetric(NamedTuple):
    """Callbacks for comparing payloads.

    ``verify`` takes two Arrow arrays and a mask of candidate pairs, and returns a mask of matches.
    ``is_near`` checks whether a payload is close enough to a leader's payload to join its clique.
    """

    verify: Verifier
    is_near: Callable[[Column, Column], Column]


def link_items(
    items: DataFrame, keys: DataFrame, metric: SimilarityMetric, pack: bool = False
) -> DataFrame:
    """Return ``n_links`` and ``component_id`` for each ``item`` that has duplicates or links.

    An item represents ``copies`` identical rows whose smallest id is ``first_id``. Its ``payload``
    is a list of ``size`` numbers. ``keys`` has one row per ``item`` and ``key``, with ``at_home``
    false for probe-only keys. Links are counted between rows, and a component is identified by its
    smallest id. If keys also collide by chance, set ``pack`` to combine the many resulting tiny
    blocks into shared tiles.
    """
    with workspace() as stage:
        members = stage(
            _collect_item_blocks(keys).join(items.select("item", "size"), "item")
        )
        n_packs = members.count() // PACK_ITEMS + 1 if pack else None
        cliques = _find_cliques(members, items, metric, stage)
        members = members.join(
            cliques.select("item", F.col("root").alias("clique")), "item", "left"
        )
        matches = stage(
            _verify_tiles(
                _assign_tiles(members, items, n_packs), metric.verify
            ).unionByName(cliques)
        )
        edges = matches.select(
            F.col("item").alias("source"), F.col("root").alias("target")
        )
        components = connected_components(edges).withColumnRenamed("node", "item")
        links = matches.groupBy("item").agg(F.sum("links").alias("links"))
        linked = (
            items.join(links.join(components, "item"), "item", "left")
            .filter(F.col("links").isNotNull() | (F.col("copies") > 1))
            .select(
                "item",
                "first_id",
                (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                F.coalesce("component", "item").alias("component"),
            )
        )
        return _assign_component_ids(linked)


def with_links(df: DataFrame, links: DataFrame, id_col: str) -> DataFrame:
    """Replace ``item`` with ``n_links``, ``component_id`` and ``kept``.

    ``kept`` is true for the smallest id in each component. Rows with a null item bypass the join,
    which is salted to spread the duplicates of a hot item across partitions.
    """
    has_item = F.col("item").isNotNull()
    joined = lookup(df.filter(has_item), links, ["item"], salt_by=[id_col])
    return (
        joined.unionByName(df.filter(~has_item), allowMissingColumns=True)
        .withColumn("n_links", F.coalesce("n_links", F.lit(0)))
        .withColumn("component_id", F.coalesce("component_id", id_col))
        .withColumn("kept", F.col("component_id").eqNullSafe(F.col(id_col)))
        .drop("item")
    )


def _collect_item_blocks(keys: DataFrame) -> DataFrame:
    has_candidates = (F.min("item") < F.max("item")) & F.max("at_home")
    leaders = keys.groupBy("key").agg(
        F.min("item").alias("block"), has_candidates.alias("shared")
    )
    joined = lookup(keys, leaders.filter("shared"), ["key"], "inner", salt_by=["item"])
    return joined.groupBy("item").agg(
        F.sort_array(F.collect_set("block")).alias("blocks")
    )


def _find_cliques(
    members: DataFrame, items: DataFrame, metric: SimilarityMetric, stage: Stage
) -> DataFrame:
    """Return each clique member with its in-clique ``links`` count and its leader as ``root``."""
    item_roots = members.select("item", F.col("blocks")[0].alias("root"))
    oversized = item_roots.groupBy("root").count().filter(F.col("count") > CROWD_ITEMS)
    if oversized.isEmpty():
        return empty_dataframe(members.sparkSession, StructType.fromDDL(_LINKS_SCHEMA))
    leaders = items.select(
        F.col("item").alias("root"), F.col("payload").alias("leader")
    )
    leaders = stage(leaders.join(stage(oversized), "root", "left_semi"))
    clique_members = stage(
        lookup(item_roots, leaders, ["root"], "inner", salt_by=["item"])
        .join(items, "item")
        .filter(metric.is_near(F.col("payload"), F.col("leader")))
        .select("item", "root", "copies")
    )
    clique_sizes = clique_members.groupBy("root").agg(F.sum("copies").alias("rows"))
    joined = lookup(clique_members, clique_sizes, ["root"], "inner", salt_by=["item"])
    return joined.select(
        "item", "root", (F.col("rows") - F.col("copies")).alias("links")
    )


def _assign_tiles(
    members: DataFrame, items: DataFrame, n_packs: int | None
) -> DataFrame:
    """Assign items to tiles, returning one row per item and tile.

    If a block has exactly one clique, that clique gets its own negatively numbered partitions,
    which are paired only with the non-clique partitions.
    """

    def count_parts(condition: Column) -> Column:
        n_values = F.sum(F.when(condition, F.col("size")))
        return F.ceil(
            F.greatest(
                F.count_if(condition) / PART_ITEMS, n_values / VALUES_PER_PARTITION
            )
        )

    memberships = members.select("*", F.posexplode("blocks").alias("rank", "block"))
    first_block = F.col("blocks")[0]
    in_clique = F.col("clique").isNotNull()
    one_clique = F.min("clique") == F.max("clique")
    pack = F.when(F.count("*") <= TINY_ITEMS, F.pmod("block", F.lit(n_packs)))
    blocks = memberships.groupBy("block").agg(
        F.coalesce(pack, "block").alias("pack"),
        ((F.min(first_block) == F.max(first_block)) & (F.min("rank") > 0)).alias(
            "settled_earlier"
        ),
        F.when(one_clique, count_parts(in_clique)).otherwise(0).alias("clique_parts"),
        F.when(one_clique, count_parts(~in_clique))
        .otherwise(count_parts(F.lit(True)))
        .alias("parts"),
    )
    blocks = blocks.filter(~F.col("settled_earlier") & (F.col("parts") > 0))

    isolated = in_clique & (F.col("clique_parts") > 0)
    salt = F.xxhash64("item")
    part = F.when(isolated, -1 - F.pmod(salt, "clique_parts")).otherwise(
        F.pmod(salt, "parts")
    )
    other_parts = F.sequence(
        F.when(isolated, 0).otherwise(-F.col("clique_parts")), F.col("parts") - 1
    )
    # Treat the clique as an extra earlier block, since its pairs have already been counted.
    earlier_blocks = F.array_append(
        F.slice("blocks", 1, F.col("rank")), F.bitwise_not("clique")
    )
    return (
        lookup(memberships, blocks, ["block"], "inner", salt_by=["item"])
        .join(items.select("item", "copies", "payload"), "item")
        .withColumn("other", F.explode(other_parts))
        .select(
            "pack",
            "block",
            F.least(part, "other").alias("low"),
            F.greatest(part, "other").alias("high"),
            part.alias("part"),
            "item",
            "copies",
            F.array_compact(earlier_blocks).alias("earlier_blocks"),
            "payload",
        )
    )


def _verify_tiles(tiles: DataFrame, verify: Verifier) -> DataFrame:
    """Return each tile's linked items with their tile-local ``links`` count and ``root``."""

    def verify_tile(tile: pa.Table) -> pa.Table:
        item, copies, part = (
            tile[name].to_numpy() for name in ("item", "copies", "part")
        )
        low = tile["low"][0].as_py()
        high = tile["high"][0].as_py()
        left = np.flatnonzero(part == low)
        right = np.flatnonzero(part == high)
        pair_mask = ~_shares_earlier_block(
            tile["earlier_blocks"].combine_chunks(), left, right
        )
        block = tile["block"].to_numpy()
        pair_mask &= block[left, None] == block[right]
        if low == high:
            pair_mask &= left[:, None] < right
        if pair_mask.any():
            payloads = tile["payload"].combine_chunks()
            pair_mask = verify(payloads.take(left), payloads.take(right), pair_mask)

        links = np.zeros(len(tile), np.int64)
        links[left] += pair_mask @ copies[right]
        links[right] += copies[left] @ pair_mask
        rows, columns = np.nonzero(pair_mask)
        roots = item[_find_roots(len(tile), left[rows], right[columns])]
        linked = links > 0
        return pa.table(
            {"item": item[linked], "root": roots[linked], "links": links[linked]}
        )

    by_tile = tiles.groupBy("pack", "low", "high")
    return by_tile.applyInArrow(verify_tile, _LINKS_SCHEMA)


def _shares_earlier_block(
    earlier_blocks: pa.Array, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    blocks, offsets = flatten_lists(earlier_blocks)
    _, cols, counts = np.unique(blocks, return_inverse=True, return_counts=True)
    shared = counts[cols] > 1
    rows = offsets_to_row_indices(offsets)[shared]
    cols = (np.cumsum(counts > 1) - 1)[cols[shared]]
    shares_block = np.zeros((len(left), len(right)), bool)
    for word in np.unique(cols // 64):
        in_word = cols // 64 == word
        masks = np.zeros(len(earlier_blocks), np.int64)
        np.bitwise_or.at(masks, rows[in_word], 1 << (cols[in_word] % 64))
        shares_block |= (masks[left, None] & masks[right]) != 0
    return shares_block


def _find_roots(n_nodes: int, sources: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Return the smallest node in each node's connected component."""
    roots = np.arange(n_nodes)
    while len(sources):
        np.minimum.at(roots, np.maximum(sources, targets), np.minimum(sources, targets))
        while (roots != (grandparents := roots[roots])).any():
            roots = grandparents
        unmerged = roots[sources] != roots[targets]
        sources = roots[sources[unmerged]]
        targets = roots[targets[unmerged]]
    return roots


def _assign_component_ids(linked: DataFrame) -> DataFrame:
    with staged(linked) as linked:
        component_ids = linked.groupBy("component").agg(
            F.min("first_id").alias("component_id")
        )
        joined = lookup(linked, component_ids, ["component"], "inner", salt_by=["item"])
        return materialize(joined.select("item", "n_links", "component_id"), "links")


def duplicate_aggregates(id_col: str) -> list[Column]:
    """Return the aggregate expressions that collapse duplicate rows into one item."""
    return [F.count("*").alias("copies"), F.min(id_col).alias("first_id")]
