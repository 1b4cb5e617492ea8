"""Predict a book's category from its title."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quireflow.functions.text import words
from quireflow.operators.changes import unwrap
from quireflow.operators.joins import lookup
from quireflow.operators.ranking import first_per_key
from quireflow.plans.catalog import job
from quireflow.sources.schemas import POSITION_COLUMNS
from quireflow.sources.shop import Shop
from quireflow.storage import materialize

# Sentinel values that the book table uses for a missing category, in addition to null.
NO_CATEGORY = ("", "None")
INSERT_OP = "c"


def word_votes(books: DataFrame) -> DataFrame:
    """Train the model by computing a weighted ``vote`` for each title word and category.

    A vote is the squared share of the titles containing the word that belong to the category, so
    one category-specific word outweighs several generic ones. Adding one to the denominator
    downweights words that were seen only once or twice.
    """
    category_words = books.select("categories", F.explode(words("title")).alias("word"))
    counts = materialize(category_words.groupBy("word", "categories").count(), "uses")
    totals = counts.groupBy("word").agg(F.sum("count").alias("titles"))
    share = F.col("count") / (F.col("titles") + 1)
    # Decimal sums are order-independent, which keeps tie-breaking between categories deterministic.
    vote = F.pow(share, 2).cast("decimal(8, 7)").alias("vote")
    counts_with_totals = lookup(
        counts, totals, ["word"], "inner", salt_by=["categories"]
    )
    return materialize(counts_with_totals.select("word", "categories", vote), "votes")


def contenders(titles: DataFrame, votes: DataFrame) -> DataFrame:
    """Return the candidate ``categories`` that could win or tie for each distinct ``title``.

    The winning total is at least the title's largest single vote, so one of the title's ``n`` known
    words must contribute at least ``1/n`` of that vote. This threshold prunes the many weakly
    associated categories before scoring and never discards the winner.
    """
    title_words = (
        titles.select("title").distinct().withColumn("word", F.explode(words("title")))
    )
    max_votes = votes.groupBy("word").agg(F.max("vote").alias("vote"))
    thresholds = (
        lookup(title_words, max_votes, ["word"], "inner", salt_by=["title"])
        .groupBy("title")
        .agg(F.max("vote").alias("strongest"), F.count("*").alias("known_words"))
    )
    thresholds = materialize(thresholds, "bars").withColumn(
        "word", F.explode(words("title"))
    )
    candidates = lookup(thresholds, votes, ["word"], "inner", salt_by=["title"]).filter(
        F.col("vote") * F.col("known_words") >= F.col("strongest")
    )
    return materialize(
        candidates.select("title", "categories").distinct(), "contenders"
    )


def suggest_categories(titles: DataFrame, inventory: DataFrame) -> DataFrame:
    """Add ``suggested_categories`` to rows with a ``title``, using a model trained on ``inventory``.

    Titles with no known words fall back to the most common category.
    """
    labeled_books = inventory.filter(~F.col("categories").isin(*NO_CATEGORY))
    votes = word_votes(labeled_books)
    candidate_words = contenders(titles, votes).withColumn(
        "word", F.explode(words("title"))
    )
    category_scores = (
        lookup(
            candidate_words, votes, ["word", "categories"], "inner", salt_by=["title"]
        )
        .groupBy("title", F.col("categories").alias("suggested_categories"))
        .agg(F.sum("vote").alias("votes"))
    )
    predictions = first_per_key(
        category_scores, ["title"], [F.desc("votes"), "suggested_categories"]
    )
    category_counts = labeled_books.groupBy("categories").count()
    most_common = category_counts.agg(
        F.max_by("categories", F.struct("count", "categories"))
    ).scalar()
    return lookup(
        titles, predictions.drop("votes"), ["title"], salt_by=titles.columns
    ).withColumn(
        "suggested_categories", F.coalesce("suggested_categories", most_common)
    )


@job
def book_category_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on inventory titles and suggest a category for each newly inserted book."""
    shop = Shop(spark, data_dir)
    inserts = shop.read("book_changes").filter(F.col("op") == INSERT_OP)
    titles = unwrap(inserts, *POSITION_COLUMNS, "book_id").select(
        *POSITION_COLUMNS, "book_id", "title"
    )
    return suggest_categories(titles, shop.read("inventory_books")).drop("title")
