"""Identity resolution: grouping accounts that belong to the same person."""

import string

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quireflow.operators.changes import unwrap
from quireflow.operators.graphs import connected_components
from quireflow.operators.joins import lookup
from quireflow.plans.catalog import job
from quireflow.plans.terms import CUSTOMERS
from quireflow.sources.schemas import POSITION_COLUMNS
from quireflow.sources.shop import Shop
from quireflow.storage import materialize

NAME_AND_ADDRESS = (
    "first_name",
    "last_name",
    "street",
    "house_number",
    "zip",
    "country",
)


def identity_links(versions: DataFrame) -> DataFrame:
    """Return edges between accounts that ever shared an email or a complete name and address.

    Each account is linked only to the lowest id with the same match key, so the edge count grows
    linearly with the number of accounts sharing a key.
    """
    email = F.translate(F.trim("email"), string.ascii_uppercase, string.ascii_lowercase)
    match_keys = F.array(F.array(email), F.array(*NAME_AND_ADDRESS))
    # A key containing a null but no empty string evaluates to null, so it is filtered out too.
    is_complete = ~F.array_contains("mark", "")
    account_keys = versions.select(
        F.col("customer_id").alias("source"),
        F.explode(match_keys).alias("mark"),
        *POSITION_COLUMNS
    ).filter(is_complete)
    shared_keys = (
        account_keys.groupBy("mark")
        .agg(F.min("source").alias("target"), F.max("source").alias("highest"))
        .filter(F.col("target") < F.col("highest"))
    )
    edges = lookup(
        account_keys,
        shared_keys,
        ["mark"],
        "inner",
        salt_by=["source", *POSITION_COLUMNS],
    )
    return edges.select("source", "target")


@job
def customer_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group accounts transitively linked by email or by name and address, across all versions.

    The group id is the lowest customer id in the group. Deleted accounts are included.
    """
    versions = unwrap(
        CUSTOMERS.versions(Shop(spark, data_dir)), "customer_id", *POSITION_COLUMNS
    )
    components = materialize(
        connected_components(identity_links(versions)), "components"
    )
    groups = components.groupBy("component").agg(
        F.min("node").alias("group_id"), F.count("*").alias("group_size")
    )
    linked_accounts = lookup(
        components, groups, ["component"], "inner", salt_by=["node"]
    )
    accounts = versions.select("customer_id").distinct()
    return accounts.join(
        linked_accounts, F.col("customer_id") == F.col("node"), "left"
    ).select(
        "customer_id",
        F.coalesce("group_id", "customer_id").alias("group_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
    )
