"""Exact frequent itemset mining up to a maximum itemset size.

Itemsets grow one item at a time, in sorted order. A *family* is a basket projected onto a prefix:
the items in the basket that extend the prefix to a frequent itemset. A larger frequent itemset can
only come from two members of a family, so infrequent items and itemsets are pruned before candidate
generation. Identical families are deduplicated and weighted by their count.

Spark's FP-growth has no size limit, and would enumerate all 2^n subsets of any long basket that
recurs.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quireflow.operators.joins import lookup
from quireflow.operators.ranking import MAX_COUNT, top_per_key
from quireflow.operators.records import union_all
from quireflow.storage import materialize

BLOCK_SIZE = 128

_ITEMSET_KEY = ("prefix", "item")
_FAMILY_KEY = ("basket", "weight", "prefix")


def frequent_sets(
    baskets: DataFrame, min_support: int, max_size: int, block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Return frequent itemsets up to ``max_size`` as sorted ``items`` with their ``support``.

    ``baskets`` has a unique ``basket`` id and its ``items``; duplicate and null items are ignored.
    Basket size is unlimited. A family longer than ``block_size`` is split across tasks.
    """
    items_type = baskets.schema["items"].dataType
    occurrences = baskets.select(
        "basket",
        F.lit(1).alias("weight"),
        F.array().cast(items_type).alias("prefix"),
        F.explode(F.array_distinct("items")).alias("item"),
    ).filter(F.col("item").isNotNull())

    levels = []
    while True:
        counts = occurrences.groupBy(*_ITEMSET_KEY).agg(
            F.sum("weight").alias("support")
        )
        frequent = materialize(
            counts.filter(F.col("support") >= min_support), "frequent-sets"
        )
        levels.append(frequent)
        if len(levels) == max_size:
            break
        families = (
            lookup(
                occurrences,
                frequent.select(*_ITEMSET_KEY),
                _ITEMSET_KEY,
                "left_semi",
                salt_by=["basket"],
            )
            .groupBy(*_FAMILY_KEY)
            .agg(
                F.sort_array(F.collect_list("item")).alias("items"),
                F.count("*").alias("size"),
            )
            .filter(F.col("size") > 1)
            .groupBy("prefix", "items", "size")
            .agg(F.sum("weight").alias("weight"))
            .withColumn("basket", F.monotonically_increasing_id())
        )
        occurrences = _generate_candidates(
            materialize(families, "families"), min_support, block_size
        )

    itemset = F.concat("prefix", F.array("item")).alias("items")
    return union_all(levels).select(itemset, "support")


def _generate_candidates(
    families: DataFrame, min_support: int, block_size: int
) -> DataFrame:
    """Generate all occurrences of the itemsets one item larger that could still be frequent."""
    suffix = F.slice("items", F.col("place") + 2, F.size("items"))
    pairs = (
        families.filter(F.col("size") <= block_size)
        .select(*_FAMILY_KEY, "items", F.posexplode("items").alias("place", "item"))
        .select(*_FAMILY_KEY, "item", F.explode(suffix).alias("partner"))
    )
    long_families = families.filter(F.col("size") > block_size)
    if not long_families.isEmpty():
        pairs = _with_long_families(pairs, long_families, min_support, block_size)
    return pairs.select(
        "basket",
        "weight",
        F.concat("prefix", F.array("item")).alias("prefix"),
        F.col("partner").alias("item"),
    )


def _with_long_families(
    pairs: DataFrame, families: DataFrame, min_support: int, block_size: int
) -> DataFrame:
    """Add the occurrences in long families without enumerating every pair in the longest ones.

    A frequent itemset occurs in at least ``min_support`` baskets, so candidate generation can skip
    ``min_support - 1`` of them and still find it. For each itemset the longest families are skipped,
    and are only checked against the candidates generated from other families.
    """
    members = (
        families.select(
            *_FAMILY_KEY, "size", F.posexplode("items").alias("place", "item")
        )
        .withColumn("block", F.floor(F.col("place") / block_size))
        .repartition(*_FAMILY_KEY, "block")
    )
    members = materialize(members, "members")
    unit_weight = members.filter(F.col("weight") == 1)
    by_size = [F.desc("size"), "basket"]
    skipped = top_per_key(
        unit_weight, _ITEMSET_KEY, by_size, min(min_support - 1, MAX_COUNT), "rank"
    )
    skipped = skipped.select(*_FAMILY_KEY, "item")

    last_block = F.floor((F.col("size") - 1) / block_size)
    left = members.join(skipped, [*_FAMILY_KEY, "item"], "left_anti").select(
        *_FAMILY_KEY, "item", F.explode(F.sequence("block", last_block)).alias("block")
    )
    right = members.select(*_FAMILY_KEY, "block", F.col("item").alias("partner"))
    generated = pairs.unionByName(
        left.join(right, [*_FAMILY_KEY, "block"])
        .filter(F.col("item") < F.col("partner"))
        .drop("block")
    )
    candidates = lookup(
        generated.drop("basket", "weight").distinct(), skipped, _ITEMSET_KEY, "inner"
    )
    return generated.unionByName(
        candidates.join(right, [*_FAMILY_KEY, "partner"], "left_semi")
    )
