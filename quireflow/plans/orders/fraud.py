"""Rule-based fraud scoring to decide which large orders to hold.

The logs have no fraud labels to train a model on. Each risk signal has a fixed weight instead,
and every decision lists the signals that contributed to it.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quireflow.functions.times import DAY, shift_timestamp
from quireflow.operators.changes import validity_periods
from quireflow.operators.joins import as_of_join, lookup
from quireflow.operators.ordered import running_sum, scan
from quireflow.operators.records import union_all
from quireflow.plans.browsing.conversion import with_recent_views
from quireflow.plans.catalog import job
from quireflow.plans.orders.alerts import BIG_PURCHASE_CENTS
from quireflow.plans.terms import CUSTOMERS, VIEW, is_event, is_logged_in
from quireflow.sources.schemas import POSITION_COLUMNS, TIME_ORDER
from quireflow.sources.shop import Shop
from quireflow.storage import materialize

RISK_WEIGHTS = {
    "unknown_customer": 40,
    "leaves_orders_unpaid": 35,
    "contact_just_changed": 30,
    "no_browsing": 25,
    "unusually_large": 20,
    "raised_since_placing": 20,
    "first_order": 20,
}
HOLD_THRESHOLD = 50

CONTACT_FIELDS = ("email", "street", "house_number", "zip", "city", "country")
RECENT_WINDOW = DAY
UNUSUAL_AMOUNT_FACTOR = 5


def _risk_signals() -> dict[str, Column]:
    earlier_orders = F.col("earlier_orders")
    avg_amount = F.try_divide("earlier_amount", earlier_orders)
    return {
        "unknown_customer": F.col("contact_no").isNull(),
        "leaves_orders_unpaid": (earlier_orders > 0)
        & (2 * F.col("unpaid_orders") >= earlier_orders),
        "contact_just_changed": F.col("contact_since")
        >= shift_timestamp("record_time", -RECENT_WINDOW),
        "no_browsing": F.col("view_count") == 0,
        "unusually_large": F.col("total_amount") > UNUSUAL_AMOUNT_FACTOR * avg_amount,
        "raised_since_placing": F.col("total_amount")
        > UNUSUAL_AMOUNT_FACTOR * F.col("placed_amount"),
        "first_order": earlier_orders == 0,
    }


def _orders_with_payment_time(shop: Shop) -> DataFrame:
    """Return each order's first version (``placing``) and payment time, floored at placement."""
    placement = F.struct(*TIME_ORDER, "customer_id", "total_amount")
    first_payments = (
        shop.read("payments")
        .groupBy(F.col("reference_number").alias("purchase_id"))
        .agg(F.min("record_time").alias("paid_at"))
    )
    paid_at = F.when(
        F.col("paid_at").isNotNull(), F.greatest("paid_at", "placing.record_time")
    )
    return (
        shop.read("purchases")
        .groupBy("purchase_id")
        .agg(F.min(placement).alias("placing"))
        .join(first_payments, "purchase_id", "left")
        .withColumn("paid_at", paid_at)
    )


def _with_order_history(alerts: DataFrame, orders: DataFrame) -> DataFrame:
    """Add the original amount and totals of the customer's other orders strictly before the alert."""
    placed = orders.select("placing.*").withColumnRenamed(
        "total_amount", "earlier_amount"
    )
    placed = placed.withColumns({"earlier_orders": F.lit(1), "unpaid_orders": F.lit(1)})
    paid = (
        orders.dropna(subset="paid_at")
        .select("placing.*", "paid_at")
        .drop("total_amount")
    )
    paid = paid.withColumns(
        {"record_time": F.col("paid_at"), "unpaid_orders": F.lit(-1)}
    )
    metrics = ["earlier_orders", "earlier_amount", "unpaid_orders"]
    running_totals = scan(
        union_all([alerts, placed, paid]).withColumn(
            "is_history", F.col("purchase_id").isNull()
        ),
        ["customer_id"],
        ["record_time", "is_history", *POSITION_COLUMNS],
        **{name: running_sum(F.coalesce(name, F.lit(0))) for name in metrics},
    )
    running_totals = running_totals.filter(~F.col("is_history")).select(
        *alerts.columns, *metrics
    )

    # The running sums include the alert's own order if an earlier version placed it; subtract it.
    alert_time = F.col("record_time")
    placed_amount = F.col("placing.total_amount").cast("long")
    same_customer = F.col("placing.customer_id") == F.col("customer_id")
    is_counted = (same_customer & (F.col("placing.record_time") < alert_time)).cast(
        "int"
    )
    is_unpaid = F.coalesce(F.col("paid_at") >= alert_time, F.lit(True)).cast("int")
    own_contributions = zip(
        metrics, [is_counted, is_counted * placed_amount, is_counted * is_unpaid]
    )
    joined = lookup(
        materialize(running_totals, "alerts"),
        orders,
        ["purchase_id"],
        "inner",
        POSITION_COLUMNS,
    )
    return joined.select(
        *alerts.columns,
        placed_amount.alias("placed_amount"),
        *[
            (F.col(name) - contribution).alias(name)
            for name, contribution in own_contributions
        ],
    )


def _with_contact_history(alerts: DataFrame, shop: Shop) -> DataFrame:
    """Add the customer's email and last contact change time, as of each alert."""
    versions = CUSTOMERS.versions(shop, *CONTACT_FIELDS)
    contacts = validity_periods(
        versions, "customer_id", "after_row", "contact_no"
    ).select(
        "customer_id",
        F.col("valid_from").alias("record_time"),
        F.struct("after_row.email", "contact_no", "valid_from", "valid_to").alias(
            "after_row"
        ),
    )
    is_valid = F.col("valid_to").isNull() | (F.col("record_time") < F.col("valid_to"))
    aliases = {
        "email": "customer_email",
        "contact_no": "contact_no",
        "valid_from": "contact_since",
    }
    return as_of_join(alerts, materialize(contacts, "contacts"), "customer_id").select(
        *alerts.columns,
        *[F.when(is_valid, F.col(old)).alias(new) for old, new in aliases.items()],
    )


@job
def big_purchase_fraud_review(
    spark: SparkSession, data_dir: str, threshold: int = BIG_PURCHASE_CENTS
) -> DataFrame:
    """Score each big-purchase alert and decide whether to hold or release its order.

    Scoring uses only data known as of the alert time: the customer's other orders and payments,
    their browsing in the last day, and changes to their address or email. An amended order
    raises a new alert and is scored again.
    """
    shop = Shop(spark, data_dir)
    alerts = shop.read("purchases").filter(F.col("total_amount") > threshold)
    alerts = _with_order_history(
        alerts.drop("book_ids", "packet"),
        materialize(_orders_with_payment_time(shop), "orders"),
    )
    enriched_alerts = materialize(_with_contact_history(alerts, shop), "cases")
    views = shop.read("interactions").filter(is_event(VIEW) & is_logged_in())
    signals = _risk_signals()
    score = sum(
        F.when(signal, RISK_WEIGHTS[name]).otherwise(0)
        for name, signal in signals.items()
    )
    reasons = F.array_compact(
        F.array(*[F.when(signal, name) for name, signal in signals.items()])
    )
    return with_recent_views(
        enriched_alerts, views, ("customer_email",), RECENT_WINDOW
    ).select(
        *POSITION_COLUMNS,
        "record_time",
        "purchase_id",
        "customer_id",
        "total_amount",
        "earlier_orders",
        "unpaid_orders",
        F.col("view_count").alias("recent_views"),
        reasons.alias("reasons"),
        score.alias("risk_score"),
        F.when(score >= HOLD_THRESHOLD, "hold").otherwise("release").alias("decision"),
    )
