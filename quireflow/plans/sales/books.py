"""Best sellers and market basket analysis. Each order is counted once, as originally placed."""

import math
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quireflow.operators.itemsets import frequent_sets
from quireflow.operators.joins import lookup
from quireflow.operators.ranking import top_per_key
from quireflow.plans.catalog import job
from quireflow.plans.terms import BOOKS, get_placed_orders
from quireflow.sources.shop import Shop
from quireflow.storage import materialize


def _materialize_baskets(shop: Shop) -> DataFrame:
    orders = get_placed_orders(shop.read("purchases"))
    return materialize(
        orders.selectExpr("purchase_id AS basket", "book_ids AS items"), "baskets"
    )


@job
def top_books_per_category(
    spark: SparkSession, data_dir: str, places: int = 10
) -> DataFrame:
    """Return the top ``places`` books in each current category, ranked by copies ordered."""
    shop = Shop(spark, data_dir)
    sales = (
        get_placed_orders(shop.read("purchases"))
        .select(F.explode("book_ids").alias("book_id"))
        .dropna()
        .groupBy("book_id")
        .agg(F.count("*").alias("copies"))
        .join(BOOKS.current(shop, "title", "categories"), "book_id", "left")
    )
    top_books = top_per_key(
        sales, ["categories"], [F.desc("copies"), "book_id"], places, "sales_rank"
    )
    return top_books.select("categories", "sales_rank", "book_id", "title", "copies")


@job
def books_bought_together(
    spark: SparkSession, data_dir: str, min_orders: int = 2
) -> DataFrame:
    """Find pairs of books that are ordered together and compute their lift."""
    baskets = _materialize_baskets(Shop(spark, data_dir))
    itemsets = frequent_sets(baskets, min_orders, max_size=2)
    item_support = itemsets.filter(F.size("items") == 1).select(
        F.get("items", 0), "support"
    )
    pairs = (
        itemsets.filter(F.size("items") == 2)
        .select(F.get("items", 0), F.get("items", 1), "support")
        .toDF("book_a", "book_b", "pair_orders")
    )
    for book_col, count_col in (("book_a", "orders_a"), ("book_b", "orders_b")):
        pairs = lookup(
            pairs,
            item_support.toDF(book_col, count_col),
            [book_col],
            "inner",
            ["book_a", "book_b"],
        )
    observed = F.col("pair_orders").cast("double") * baskets.count()
    expected = F.col("orders_a").cast("double") * F.col("orders_b")
    return pairs.withColumn("lift", observed / expected)


@job
def frequent_book_sets(
    spark: SparkSession,
    data_dir: str,
    min_orders: int = 3,
    min_share: Fraction = Fraction(1, 10_000),
    max_size: int = 4,
) -> DataFrame:
    """Mine frequent itemsets of two or more books as candidates for bundles."""
    baskets = _materialize_baskets(Shop(spark, data_dir))
    min_support = max(min_orders, math.ceil(baskets.count() * min_share))
    return (
        frequent_sets(baskets, min_support, max_size)
        .selectExpr(
            "items AS book_set", "size(items) AS set_size", "support AS order_count"
        )
        .filter(F.col("set_size") > 1)
    )
