"""Shared business definitions for the shop's orders, payments, events and CDC tables."""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import UTC, datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quireflow.operators.changes import narrow_images, snapshot_envelopes, unwrap
from quireflow.operators.ranking import first_per_key, last_per_key
from quireflow.sources.schemas import ARRIVAL_ORDER, TABLE_SCHEMAS, TIME_ORDER
from quireflow.sources.shop import Shop

# Website event types and carrier statuses. Values are compared by exact match.
VIEW, CART, CHECKOUT = "view", "cart", "order"
UNDERWAY = "underway"
DELIVERED = "delivered"
LOST = "lost"

# Sort columns that order a packet's status reports by the carrier's event time.
CARRIER_ORDER = ("status_ms", "log_partition", "log_offset")

# Maximum gap, in either direction, between purchase and payment or between dispatch and delivery.
MATCH_WINDOW = timedelta(minutes=5)

# Default point in time for replays, restores and training cutoffs.
DEFAULT_AS_OF_TIME = datetime(2024, 3, 4, tzinfo=UTC)

# Returns a table's current rows for the given keys. It may also return rows for other keys.
TableReader = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class CdcTable:
    """A database table reconstructed from an initial snapshot and a CDC log.

    ``order`` lists the sort columns that determine the latest change for each key.
    """

    name: str
    snapshot: str
    changes: str
    key: str
    order: tuple[str, ...]

    def seed(self, shop: Shop) -> DataFrame:
        """Return the initial snapshot as CDC envelopes."""
        envelope_schema = StructType.fromDDL(TABLE_SCHEMAS[self.changes])
        return snapshot_envelopes(shop.read(self.snapshot), self.key, envelope_schema)

    def envelopes(self, shop: Shop) -> DataFrame:
        """Return the union of the snapshot and all changes as CDC envelopes."""
        return self.seed(shop).unionByName(shop.read(self.changes))

    def versions(self, shop: Shop, *fields: str) -> DataFrame:
        """Return every row version as ``after_row``, projected to ``fields`` (default: all)."""
        envelopes = self.envelopes(shop)
        fields = fields or envelopes.schema["after_row"].dataType.names
        return narrow_images(envelopes, self.key, fields)

    def current(self, shop: Shop, *fields: str) -> DataFrame:
        """Return the table's current state, with its key and ``fields`` (default: all)."""
        return unwrap(
            last_per_key(self.versions(shop, *fields), [self.key], self.order), self.key
        )


BOOKS = CdcTable("book", "inventory_books", "book_changes", "book_id", ARRIVAL_ORDER)

# The customer log is rekeyed upstream, which loses arrival order, so sort by time first.
CUSTOMERS = CdcTable(
    "customers", "crm_customers", "customer_changes", "customer_id", TIME_ORDER
)


def get_placed_orders(purchases: DataFrame) -> DataFrame:
    """Return the earliest record for each order, dropping later versions and duplicates."""
    return first_per_key(purchases, ["purchase_id"], TIME_ORDER)


def get_latest_orders(purchases: DataFrame) -> DataFrame:
    """Return the most recently received version of each order."""
    return last_per_key(purchases, ["purchase_id"], ARRIVAL_ORDER)


def get_packed_orders(purchases: DataFrame) -> DataFrame:
    """Return each packet's order, taken from the earliest purchase record that references it."""
    return first_per_key(
        purchases.filter(F.col("packet").isNotNull()), ["packet"], TIME_ORDER
    )


def get_latest_payments(payments: DataFrame) -> DataFrame:
    """Return the last record received for each bank transaction, reflecting any corrections."""
    return last_per_key(payments, ["transaction_id"], ARRIVAL_ORDER)


def filter_unshipped(purchases: DataFrame) -> DataFrame:
    """Return the purchase records written before a packet was assigned."""
    return purchases.filter(F.col("packet").isNull())


def is_event(*event_types: str) -> Column:
    """Return whether an interaction has one of the given event types."""
    return F.col("event_type").isin(*event_types)


def is_logged_in() -> Column:
    """Return whether an interaction has a non-empty customer email."""
    return F.col("customer_email") != ""


def has_status(*statuses: str) -> Column:
    """Return whether a carrier report has one of the given statuses."""
    return F.col("status").isin(*statuses)
