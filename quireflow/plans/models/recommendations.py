"""Recommend books that a visitor has not yet interacted with.

The model is a set of ranked lists, identified by the ``chart`` column. A global list scores all
books by popularity. Each book also has a list of its neighbours, the books visited directly before
or after it, scored by popularity plus their share of those transitions. A candidate's score for a
visitor is its maximum across the popularity list and the lists of the books they have seen.

All transitions are used, and the result is equivalent to scoring every book for every visitor, but
cheaper: for a visitor who has seen ``n`` books, the top ``count + n`` entries of a list include at
least ``count`` unseen books, so lower-ranked entries can be pruned.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quireflow.operators.joins import lookup
from quireflow.operators.ordered import total_count, previous_value, running_count, scan
from quireflow.operators.ranking import top_per_key
from quireflow.operators.records import union_all
from quireflow.operators.skew import compute_task_count
from quireflow.plans.catalog import job
from quireflow.plans.terms import CART, DEFAULT_AS_OF_TIME, VIEW, is_event, is_logged_in
from quireflow.sources.schemas import TIME_ORDER
from quireflow.sources.shop import Shop
from quireflow.storage import materialize

# Subtracted from each book pair's visitor count, since a single transition is mostly noise.
TRANSITION_DISCOUNT = 0.75

# Pseudo-count added to each book's transitions to downweight the neighbours of low-traffic books.
PRIOR_TRANSITIONS = 10

# Popularity carries the same weight as this many of the visitor's seen books.
POPULARITY_WEIGHT = 3

# Ranked lists are joined by page, so a lookup needs one row per page instead of one per rank.
RANKS_PER_PAGE = 32

# Target number of candidates to rank per task, and per salt bucket of a single visitor.
CANDIDATES_PER_TASK = 1_000_000
OFFERS_PER_PART = 50_000

_INTEREST_KEY = ("customer_email", "book_id")


def related_books(interactions: DataFrame) -> DataFrame:
    """Return the neighbours of each book (``chart``) with their ``share`` of its transitions."""
    transitions = scan(
        interactions,
        ["customer_email"],
        TIME_ORDER,
        neighbour=previous_value(F.col("book_id")),
    )
    pair = F.sort_array(F.array("book_id", "neighbour")).alias("pair")
    edges = (
        transitions.filter(F.col("book_id") != F.col("neighbour"))
        .groupBy(pair)
        .agg(F.count_distinct("customer_email").alias("visitors"))
        .select(F.explode(F.array("pair", F.reverse("pair"))).alias("pair"), "visitors")
        .selectExpr("pair[0] AS book_id", "pair[1] AS neighbour", "visitors")
    )
    edges = materialize(edges, "links")
    transition_totals = edges.groupBy("book_id").agg(F.sum("visitors").alias("steps"))
    share = (F.col("visitors") - TRANSITION_DISCOUNT) / (
        F.col("steps") + PRIOR_TRANSITIONS
    )
    return lookup(
        edges, transition_totals, ["book_id"], "inner", salt_by=["neighbour"]
    ).select(
        F.col("book_id").alias("chart"),
        F.col("neighbour").alias("book_id"),
        share.alias("share"),
    )


def popular_books(seen_books: DataFrame) -> DataFrame:
    """Score books by their weighted share of visitor-book pairs. This list has no ``chart`` key."""
    visitor_counts = seen_books.groupBy("book_id").agg(F.count("*").alias("audience"))
    share = F.col("audience") / seen_books.agg(F.count("*")).scalar()
    return visitor_counts.select("book_id", (POPULARITY_WEIGHT * share).alias("score"))


def recommend(interactions: DataFrame, count: int) -> DataFrame:
    """Return up to ``count`` top-scoring unseen books for each visitor in ``interactions``."""
    book_hash = F.xxhash64("book_id")
    seen_books = materialize(
        interactions.select(*_INTEREST_KEY).distinct(), "seen"
    ).withColumn("draw", book_hash)
    popularity_scores = materialize(popular_books(seen_books), "popular")
    neighbours = lookup(
        related_books(interactions),
        popularity_scores,
        ["book_id"],
        "inner",
        salt_by=["chart"],
    )
    neighbour_scores = neighbours.withColumn(
        "score", F.col("score") + F.col("share")
    ).drop("share")
    scores = materialize(union_all([neighbour_scores, popularity_scores]), "entries")
    sort_keys = {
        "weakness": (-F.col("score") * 2.0**60).cast("long"),
        "draw": book_hash,
    }
    ranked_lists = scan(
        scores.withColumns(sort_keys), ["chart"], list(sort_keys), place=running_count()
    )
    ranked_lists = materialize(ranked_lists.drop(*sort_keys), "charts")

    seen_with_counts = scan(
        seen_books,
        ["customer_email"],
        ["draw"],
        nth=running_count(),
        books=total_count(F.lit(True)),
    )
    seen_with_counts = materialize(seen_with_counts.drop("draw"), "counted")
    keys_with_popularity = F.array("book_id", F.lit(None))
    list_keys = F.when(F.col("nth") == 1, keys_with_popularity).otherwise(
        F.array("book_id")
    )
    visitor_lists = seen_with_counts.select(
        "customer_email", "books", F.explode(list_keys).alias("chart")
    )
    list_lengths = ranked_lists.groupBy("chart").agg(F.count("*").alias("places"))
    visitor_lists = lookup(
        visitor_lists, list_lengths, ["chart"], "inner", salt_by=["customer_email"]
    )
    max_rank = F.least("places", F.col("books") + count)
    visitor_lists = materialize(
        visitor_lists.withColumn("places", max_rank), "consulted"
    )
    page_starts = F.sequence(F.lit(1), "places", F.lit(RANKS_PER_PAGE))
    page_requests = visitor_lists.withColumn("page", F.explode(page_starts))
    pages = ranked_lists.withColumn(
        "page", F.col("place") - (F.col("place") - 1) % RANKS_PER_PAGE
    )
    candidates = lookup(
        page_requests, pages, ["chart", "page"], "inner", salt_by=["customer_email"]
    )
    candidates = candidates.filter(F.col("place") <= F.col("places"))

    # Shuffle candidates once, by visitor. Salt visitors with many seen books by book to limit skew.
    (candidate_count,) = visitor_lists.agg(F.sum("places")).first()
    task_count = compute_task_count(
        candidates, candidate_count or 0, CANDIDATES_PER_TASK
    )
    salt_buckets = F.ceil(F.col("books") * (F.col("books") + count) / OFFERS_PER_PART)

    # Union in seen books with a null score, which marks them for exclusion.
    unseen_candidates = (
        union_all([candidates, seen_with_counts])
        .select(*_INTEREST_KEY, "score", F.pmod(book_hash, salt_buckets).alias("part"))
        .repartition(task_count, "customer_email", "part")
        .groupBy(*_INTEREST_KEY, "part")
        .agg(
            F.max("score").alias("score"),
            F.every(F.col("score").isNotNull()).alias("is_unseen"),
        )
        .filter("is_unseen")
    )
    top_books = top_per_key(
        unseen_candidates,
        ["customer_email"],
        [F.desc("score"), book_hash],
        count,
        "book_rank",
    )
    return top_books.select("customer_email", "book_rank", "book_id", "score")


@job
def book_recommendations(
    spark: SparkSession,
    data_dir: str,
    cutoff: datetime = DEFAULT_AS_OF_TIME,
    count: int = 10,
) -> DataFrame:
    """Recommend up to ``count`` unseen books per visitor from pre-cutoff views and cart additions."""
    interactions = (
        Shop(spark, data_dir)
        .read("interactions")
        .filter(is_event(VIEW, CART) & is_logged_in() & (F.col("record_time") < cutoff))
    )
    return recommend(interactions.select(*_INTEREST_KEY, *TIME_ORDER), count)
