"""Assemble the shop's streaming jobs into a single application."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quireflow.operators.records import union_all
from quireflow.plans.browsing import carts, sketches, views, visits
from quireflow.plans.catalog import job
from quireflow.plans.changes import feeds, tables
from quireflow.plans.ingest import files, messages
from quireflow.plans.logs import copies
from quireflow.plans.orders import alerts, credit, enrichment, lifecycle
from quireflow.plans.payments import outstanding, transactions
from quireflow.plans.sales import geography
from quireflow.plans.search import balance, exports
from quireflow.plans.shipping import delivery, tracking
from quireflow.plans.terms import BOOKS, CUSTOMERS
from quireflow.sources.shop import Shop
from quireflow.storage import create_scratch_folder
from quireflow.streaming.application import Application
from quireflow.streaming.jobs import StreamJob


def build_shop_application(shop: Shop, home: str) -> Application:
    """Register all streaming jobs lazily. No job is built or reads input until requested."""
    app = Application(home)
    _add_chained_jobs(app, shop)

    def add_job(
        name: str, job_factory: Callable[..., StreamJob], *source_logs: str
    ) -> None:
        app.add(name, lambda home: job_factory(*map(shop.stream, source_logs), home))

    add_job("book_catalog_import", files.book_import, "catalog_files")
    add_job("customer_file_import", files.customer_import, "customer_files")
    add_job("search_upsert_by_key", exports.BookIndexSync, "book_changes")

    add_job("views_per_category_30s", views.category_views, "interactions")
    add_job("trending_books_sliding", views.TrendingBooks, "interactions")
    add_job("approx_heavy_hitter_books", sketches.HeavyHitters, "interactions")
    add_job("interaction_archive", copies.daily_archive, "interactions")
    add_job("interaction_dedup_stream", visits.marked_interactions, "interactions")
    add_job("browse_sessions_stream", visits.BrowseSessions, "interactions")

    add_job("purchase_table_latest", lifecycle.purchase_table, "purchases")
    add_job("purchase_frames_publish", messages.frame_log, "purchases")
    add_job("stream_observe", copies.ObservedPurchases, "purchases")
    add_job("big_purchase_alerts", alerts.big_purchases, "purchases")
    add_job("purchase_velocity_alerts", alerts.OrderBursts, "purchases")
    add_job(
        "order_lifecycle",
        lifecycle.OrderLifecycle,
        "purchases",
        "payments",
        "shipments",
    )

    add_job("payment_table_latest", transactions.payment_table, "payments")
    add_job("payment_totals_5s", transactions.payment_totals, "payments")
    add_job(
        "outstanding_payments_stream",
        outstanding.OutstandingPayments,
        "purchases",
        "payments",
    )
    add_job("search_export_outstanding", balance.BalanceSeries, "purchases", "payments")
    add_job("credit_limit_holds", credit.CreditDecisions, "purchases", "payments")

    add_job("shipping_time_stream", delivery.ShippingTimes, "shipments")
    add_job("delivery_times_stream", delivery.DeliveryLog, "shipments")
    add_job("packet_status_fold", tracking.PacketTracking, "shipments")
    add_job("stuck_packet_alerts", tracking.StuckPacketAlerts, "shipments")
    return app


def _add_chained_jobs(app: Application, shop: Shop) -> None:
    """Register the jobs that consume other jobs' output, along with their upstream feeds."""
    app.add("book_flat_feed", lambda home: feeds.flat_feed(shop, BOOKS, home))
    app.add("book_raw_feed", lambda home: feeds.raw_feed(shop, BOOKS, home))
    app.add("customer_flat_feed", lambda home: feeds.flat_feed(shop, CUSTOMERS, home))
    app.add("customer_raw_feed", lambda home: feeds.raw_feed(shop, CUSTOMERS, home))
    app.add(
        "book_table_sync",
        lambda feed, home: tables.TableSync(BOOKS, feed.log.stream(), home=home),
        "book_raw_feed",
    )
    app.add(
        "customer_table_sync",
        lambda feed, home: tables.CustomerSync(feed.log.stream(), home=home),
        "customer_raw_feed",
    )
    app.add(
        "customers_per_city_live",
        lambda feed, home: tables.CustomersPerCity(feed.log.stream(), home=home),
        "customer_raw_feed",
    )
    app.add(
        "enriched_orders_refresh",
        lambda feed, home: enrichment.EnrichedOrders(
            shop.stream("purchases"), feed.log.stream(), home=home
        ),
        "customer_raw_feed",
    )
    app.add(
        "purchase_enriched_asof_stream",
        lambda feed, home: enrichment.PointInTimeEnrichment(
            shop.stream("purchases"), feed.log.stream(), home=home
        ),
        "customer_raw_feed",
    )
    app.add(
        "views_per_title",
        lambda books, home: views.TitleViews(
            shop.stream("interactions"), books.rows_for, home
        ),
        "book_table_sync",
    )
    app.add(
        "purchase_enriched",
        lambda customers, home: enrichment.PurchaseEnrichment(
            shop.stream("purchases"), customers.rows_for, home
        ),
        "customer_table_sync",
    )
    app.add(
        "purchases_per_city_30m",
        lambda enriched, home: geography.build_city_counts_job(
            enriched.log.stream(), home
        ),
        "purchase_enriched",
    )
    app.add(
        "search_export_purchases",
        lambda enriched, home: exports.build_purchase_export(
            enriched.log.stream(), home
        ),
        "purchase_enriched",
    )
    app.add(
        "purchases_from_carts",
        lambda dedup_job, home: carts.CartPurchases(dedup_job.log.stream(), home),
        "interaction_dedup_stream",
    )
    app.add(
        "abandoned_cart_alerts",
        lambda dedup_job, home: carts.AbandonedCarts(dedup_job.log.stream(), home),
        "interaction_dedup_stream",
    )


@job
def shop_application_run(
    spark: SparkSession, data_dir: str, home: str | None = None
) -> DataFrame:
    """Run all streaming jobs on the available input, stop them, and return their row counts.

    Reusing ``home`` resumes each job from its checkpoint. Use ``quireflow follow`` to run the jobs
    continuously instead.
    """
    app = build_shop_application(
        Shop(spark, data_dir), home or create_scratch_folder(spark, "job")
    )
    app.catch_up(app.inputs)
    return union_all(
        app.job(name)
        .result()
        .select(
            F.lit(name).alias("job_name"),
            F.lit(", ".join(inputs)).alias("reads_from"),
            F.count("*").alias("stored_rows"),
        )
        for name, inputs in app.inputs.items()
    )
