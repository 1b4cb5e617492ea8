"""Mix sources to target weights using systematic sampling.

Each source gets a target word count, which gives each of its documents an expected number of
copies. These are summed cumulatively per source from a random offset, and a document is emitted
once for each integer the sum crosses at its row. It thus gets its expected count rounded up or down.

Documents are sorted by size so that rounding errors cancel between documents of similar size: a
source deviates from its target by at most the length of its longest document.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quireflow.llm.documents import (
    KEY,
    fingerprint,
    read_table,
    text_or_empty,
    join_results,
)
from quireflow.llm.words import WORD
from quireflow.operators.joins import lookup
from quireflow.operators.ordered import (
    KeyedOrder,
    running_count,
    running_sum,
    with_global_measures,
)
from quireflow.storage import materialize, workspace

# Sum expected copies and weights as decimals so that results do not depend on partitioning.
_COPIES = "decimal(18, 12)"
_WEIGHT = "decimal(38, 18)"


@dataclass(frozen=True)
class Mixture:
    """Configuration for a data mixture.

    ``weights`` is either a mapping from source to weight, with missing sources defaulting to 0, or
    a sequence assigned round-robin to the sources in code point order, nulls last. ``budget`` times
    the corpus word count is allocated to sources by weight. Each source is capped at ``max_epochs``
    times its own word count, and the excess is redistributed among the others.
    """

    weights: Mapping[str | None, float] | Sequence[float] = (5, 2, 1)
    budget: float = 1.0
    max_epochs: float = 3
    seed: int = 0

    def __post_init__(self):
        weights = (
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if not weights or min(*weights, self.budget, self.max_epochs) < 0:
            raise ValueError(
                "a mixture needs weights, and none of its numbers may be negative"
            )


def plan_mix(docs: DataFrame, mixture: Mixture = Mixture()) -> DataFrame:
    """Compute each document's ``size`` in words, its sampled ``copies`` and total words ``taken``.

    ``source_size`` and ``target`` describe its ``source``; null is treated as a regular source. A
    document without words gets no copies. Duplicate rows are counted and sampled separately. Ties
    on size are broken by a seeded hash, so sampling is deterministic.
    """
    size = F.regexp_count(text_or_empty(), F.lit(WORD)).cast("long")
    with workspace() as stage:
        sizes = stage(
            docs.select("doc_id", fingerprint("source"), "source", size.alias("size"))
        )
        sizes = sizes.withColumn("draw", F.xxhash64(F.lit(mixture.seed), *KEY))
        sources = stage(sizes.groupBy("source").agg(F.sum("size").alias("source_size")))
        targets = stage(source_targets(sources, mixture))
        joined = lookup(sizes, targets, ["source"], "inner", salt_by=["draw"])

        rate = F.least(
            F.col("target") / F.col("source_size"), F.lit(mixture.max_epochs)
        )
        expected = F.when(F.col("size") > 0, rate).otherwise(0).cast(_COPIES)
        ordering = KeyedOrder.sampled(
            sizes, ["source"], ["size", "draw"], any_size=True
        )
        cumulative = ordering.scan(stage(joined), reached=running_sum(expected))

        offset = F.pmod(F.xxhash64(F.lit(mixture.seed), "source"), F.lit(10**12))
        end = F.col("reached").cast("decimal(30, 12)") + (offset / 10**12).cast(_COPIES)
        copies = (F.floor(end) - F.floor(end - expected)).cast("long")
        plan = cumulative.withColumns(
            {"copies": copies, "taken": copies * F.col("size")}
        )
        columns = [*KEY, "source", "size", "source_size", "target", "copies", "taken"]
        return materialize(plan.select(*columns), "mix")


def mix_documents(docs: DataFrame, mixture: Mixture = Mixture()) -> DataFrame:
    """Emit each document as many times as ``plan_mix`` specifies, with its id unchanged.

    For rows with the same id, source and text, one representative row supplies all the copies.
    """
    sampled = plan_mix(docs, mixture).filter(F.col("copies") > 0)
    sampled = sampled.groupBy(*KEY).agg(F.sum("copies").alias("copies"))
    rows = join_results(docs, sampled, "inner", "source").dropDuplicates(["key"])
    return rows.select("row", F.explode(F.sequence(F.lit(1), "copies"))).select("row.*")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampled word count and source target for weights 5, 2, 1."""
    plan = plan_mix(read_table(spark, data_dir))
    return plan.select(
        "doc_id", "size", "source_size", "target", "taken", "copies", "source"
    )


def source_targets(sources: DataFrame, mixture: Mixture) -> DataFrame:
    """Add a ``target`` column to a table with one row per ``source`` and its ``source_size``.

    Repeated redistribution (water-filling) converges to the same words per unit weight for all
    uncapped sources. Sources reach their caps in a known order, so that level is the maximum over
    capping each prefix of that order and allocating the remainder. There may be as many sources as
    documents, so each task processes only a partition of them.
    """
    size = F.col("source_size")
    weight = F.col("weight")
    cap = mixture.max_epochs * size.cast("double")
    decimal_weight = weight.cast(_WEIGHT)
    weighted = _with_weights(sources, mixture.weights)
    totals = weighted.agg(F.sum(size), F.sum(F.when(weight > 0, size))).first()
    total_words, eligible_words = (total or 0 for total in totals)
    uncapped = with_global_measures(
        weighted.filter(weight > 0).withColumn("last_capped_first", -cap / weight),
        ["last_capped_first", "source"],
        words=running_sum(size),
        weights=running_sum(decimal_weight),
    )
    residual = mixture.budget * total_words - mixture.max_epochs * (
        eligible_words - F.col("words")
    )
    level = uncapped.agg(
        F.max(F.try_divide(residual, F.col("weights").cast("double")))
    ).first()[0]
    return weighted.select(
        "source", size, F.least(cap, (level or 0) * weight).alias("target")
    )


def _with_weights(
    sources: DataFrame, weights: Mapping[str | None, float] | Sequence[float]
) -> DataFrame:
    source = F.col("source")
    if isinstance(weights, Mapping):
        cases = [
            F.when(source.eqNullSafe(name), float(w)) for name, w in weights.items()
        ]
        return sources.withColumn("weight", F.coalesce(*cases, F.lit(0.0)))
    with_null_flag = sources.withColumn("unnamed", source.isNull())
    ranked = with_global_measures(
        with_null_flag, ["unnamed", "source"], turn=running_count()
    )
    weight_index = ((F.col("turn") - 1) % len(weights)).cast("int")
    return ranked.withColumn(
        "weight", F.get(F.lit([float(w) for w in weights]), weight_index)
    )
