"""SQL views over the shop's logs and tables, for ad hoc queries."""

from quireflow import storage
from quireflow.plans.application import build_shop_application
from quireflow.plans.terms import (
    BOOKS,
    CUSTOMERS,
    get_latest_orders,
    get_latest_payments,
)
from quireflow.sources.schemas import TABLE_SCHEMAS
from quireflow.sources.shop import Shop


def register_views(shop: Shop, home: str | None = None) -> None:
    """Create temporary views for ``spark.sql``.

    Each input gets a batch view with the same name and a streaming view with a ``_stream`` suffix.
    ``book``, ``customer``, ``purchase`` and ``payment`` hold the current row for each key. If the
    application's ``home`` directory is given, each streaming job's stored output is also registered
    under the job's name.
    """
    views = {}
    for table in filter(shop.has, TABLE_SCHEMAS):
        views |= {table: shop.read(table), f"{table}_stream": shop.stream(table)}
    if shop.has(BOOKS.snapshot, BOOKS.changes):
        views["book"] = BOOKS.current(shop)
    if shop.has(CUSTOMERS.snapshot, CUSTOMERS.changes):
        views["customer"] = CUSTOMERS.current(shop)
    if shop.has("purchases"):
        views["purchase"] = get_latest_orders(views["purchases"])
    if shop.has("payments"):
        views["payment"] = get_latest_payments(views["payments"])
    if home:
        app = build_shop_application(shop, home)
        started_jobs = app.inputs.keys() & storage.children(shop.spark, home)
        views |= {name: app.job(name).result() for name in started_jobs}
    for name, df in views.items():
        df.createOrReplaceTempView(name)
