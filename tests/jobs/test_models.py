"""Tests for model accuracy on held-out data, output invariants and data leakage."""

from collections import Counter, defaultdict
from itertools import islice
from statistics import median

import numpy as np
import pytest

from quireflow.plans.models.categories import book_category_suggestions
from quireflow.plans.models.delivery_forecast import delivery_time_forecast, label_trips
from quireflow.plans.models.nonpayment import nonpayment_risk_scores
from quireflow.plans.models.recommendations import book_recommendations
from quireflow.plans.models.segments import customer_segments
from tests.awkward import generate_edge_case_tables
from tests.compare import query_duckdb
from tests.shops import (
    START_TIME,
    append_input_files,
    interaction,
    log_record,
    purchase,
    report,
)

CUTOFF = "TIMESTAMPTZ '2024-03-04 00:00:00+00'"
CUTOFF_MS = int(START_TIME.timestamp() * 1000)


def query_interests(data_dir: str, cutoff_op: str) -> dict[str, set[str]]:
    sql = f"""SELECT customer_email, list(book_id) FROM interactions
              WHERE event_type IN ('view', 'cart') AND customer_email <> ''
                AND record_time {cutoff_op} {CUTOFF} GROUP BY ALL"""
    return {email: set(books) for email, books in query_duckdb(data_dir, sql)}


def get_validated_recommendations(spark, data_dir: str) -> dict[str, list[str]]:
    seen = query_interests(data_dir, "<")
    recs_by_email = defaultdict(list)
    for row in book_recommendations(spark, data_dir).orderBy("book_rank").collect():
        recs_by_email[row.customer_email].append(row)
    catalog = set().union(*seen.values())
    assert recs_by_email.keys() <= seen.keys()
    for email, seen_books in seen.items():
        books = {row.book_id for row in recs_by_email[email]}
        scores = [row.score for row in recs_by_email[email]]
        assert len(books) == min(10, len(catalog) - len(seen_books))
        assert books <= catalog and not books & seen_books
        assert [row.book_rank for row in recs_by_email[email]] == list(
            range(1, len(books) + 1)
        )
        assert scores == sorted(scores, reverse=True)
    return {
        email: [row.book_id for row in rows] for email, rows in recs_by_email.items()
    }


def test_recommendations_beat_popularity_baseline(spark, sample_data):
    data_dir = str(sample_data / "sf0.1")
    seen = query_interests(data_dir, "<")
    holdout = query_interests(data_dir, ">=")
    visitor_counts = Counter(book for books in seen.values() for book in books)
    ranked_books = sorted(
        visitor_counts, key=lambda book: (-visitor_counts[book], book)
    )
    baseline = {
        email: list(
            islice((book for book in ranked_books if book not in seen_books), 10)
        )
        for email, seen_books in seen.items()
    }

    def count_hits(recs_by_email: dict[str, list[str]]) -> int:
        return sum(
            len(holdout.get(email, set()) & set(books))
            for email, books in recs_by_email.items()
        )

    assert count_hits(get_validated_recommendations(spark, data_dir)) > count_hits(
        baseline
    )


def test_recommends_remaining_books_when_few_are_unseen(spark, awkward_shop, slicing):
    assert get_validated_recommendations(spark, awkward_shop)


def test_recommendations_use_hub_book_with_many_tied_neighbors(
    spark, tmp_path, slicing
):
    histories = {
        f"{n}-{replica}": ["hub", f"near{n}"]
        for n in range(1000)
        for replica in range(2)
    }
    histories |= {f"loner{n}": [f"far{n % 20}"] for n in range(60)}
    histories |= {f"crowd{n}": ["hub"] for n in range(6000)} | {"new": ["hub"]}
    visitor_books = [
        (email, book) for email, books in histories.items() for book in books
    ]
    views = [
        interaction(-1, n, "view", b, customer_email=email)
        for n, (email, b) in enumerate(visitor_books)
    ]
    result = book_recommendations(
        spark, append_input_files(tmp_path, interactions=views)
    )
    book_prefixes = result.selectExpr("customer_email", "left(book_id, 3)")
    assert Counter(
        book_prefixes.filter("customer_email IN ('new', 'loner0')").collect()
    ) == {
        ("new", "nea"): 10,
        ("loner0", "hub"): 1,
        ("loner0", "far"): 9,
    }


def test_outlier_trips_are_downweighted_not_dropped(spark):
    trips = spark.range(100).selectExpr(
        "0 AS delivered_ms",
        "if(id = 0, 1e9, 1000 + id) AS duration",
        "0d AS log_copies",
        "1d AS has_order",
        "'' AS country",
    )
    weights = [row.weight for row in label_trips(trips, 1).orderBy("label").collect()]
    assert len(weights) == 100 and 0 < weights[-1] < 0.01 and weights[50] == 1


@pytest.mark.parametrize(("scale", "least_area"), [("sf0.01", 0.55), ("sf0.1", 0.66)])
def test_nonpayment_risk_meets_minimum_auc(spark, sample_data, scale, least_area):
    data_dir = str(sample_data / scale)
    is_paid = dict(
        query_duckdb(
            data_dir,
            f"""SELECT purchase_id, purchase_id IN (SELECT reference_number FROM payments)
                FROM purchases GROUP BY purchase_id HAVING min(record_time) >= {CUTOFF}""",
        )
    )
    risks = dict(nonpayment_risk_scores(spark, data_dir).drop("total_amount").collect())
    assert risks.keys() == is_paid.keys()
    paid = np.array([risk for order, risk in risks.items() if is_paid[order]])
    unpaid = np.array([risk for order, risk in risks.items() if not is_paid[order]])
    assert (np.sign(unpaid[:, None] - paid).mean() + 1) / 2 >= least_area


def test_risk_ignores_payments_at_or_after_cutoff(spark, awkward_shop, tmp_path):
    tables = generate_edge_case_tables(seed=1)
    tables["payments"] = [
        row for row in tables["payments"] if row["record_time"] < START_TIME
    ]
    pre_cutoff_result = nonpayment_risk_scores(
        spark, append_input_files(tmp_path, **tables), f"{tmp_path}/home"
    )
    risks = dict(
        nonpayment_risk_scores(spark, awkward_shop).drop("total_amount").collect()
    )
    assert dict(pre_cutoff_result.drop("total_amount").collect()) == pytest.approx(
        risks
    )
    assert risks and all(0 <= risk <= 1 for risk in risks.values())
    assert list(tmp_path.glob("home/model/batch-*/stages"))


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_forecast_beats_median_baseline(spark, sample_data, scale):
    data_dir = str(sample_data / scale)
    trips = query_duckdb(
        data_dir,
        """SELECT packet, min(status_ms) FILTER (status = 'underway') AS left_at,
                  coalesce(min(status_ms) FILTER (status = 'delivered') - left_at, 0)
           FROM shipments GROUP BY packet HAVING left_at IS NOT NULL""",
    )
    baseline = median(
        duration
        for _, start_ms, duration in trips
        if duration > 0 and start_ms + duration < CUTOFF_MS
    )
    holdout = {
        packet: duration
        for packet, start_ms, duration in trips
        if start_ms >= CUTOFF_MS
    }
    predicted = dict(
        delivery_time_forecast(spark, data_dir).drop("underway_ms").collect()
    )
    assert predicted.keys() == holdout.keys()
    error = median(
        abs(predicted[packet] - duration)
        for packet, duration in holdout.items()
        if duration > 0
    )
    assert error <= 0.9 * median(
        abs(baseline - duration) for duration in holdout.values() if duration > 0
    )


def test_forecast_ignores_deliveries_at_or_after_cutoff(spark, awkward_shop, tmp_path):
    tables = generate_edge_case_tables(seed=1)
    tables["shipments"] = [
        r
        for r in tables["shipments"]
        if r["status"] != "delivered" or r["status_ms"] < CUTOFF_MS
    ]
    pre_cutoff_result = delivery_time_forecast(
        spark, append_input_files(tmp_path, **tables)
    ).drop("underway_ms")
    predicted = dict(
        delivery_time_forecast(spark, awkward_shop).drop("underway_ms").collect()
    )
    assert dict(pre_cutoff_result.collect()) == pytest.approx(predicted)
    assert predicted and all(0 < value < np.inf for value in predicted.values())


def test_models_fall_back_to_defaults_without_training_data(spark, tmp_path):
    data_dir = append_input_files(
        tmp_path,
        purchases=[purchase(0, 0, "p")],
        shipments=[report(0, 0, "k", "underway", status_ms=CUTOFF_MS)],
        book_changes=[log_record(0, 0, book_id="b", op="c", after_row={"title": "T"})],
    )
    assert nonpayment_risk_scores(spark, data_dir).first().risk == pytest.approx(0.5)
    assert delivery_time_forecast(
        spark, data_dir
    ).first().predicted_ms == pytest.approx(300_000)
    assert book_category_suggestions(spark, data_dir).collect() == [(0, 0, "b", None)]


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_category_suggestions_meet_minimum_accuracy(spark, sample_data, scale):
    data_dir = str(sample_data / scale)
    inserts = query_duckdb(
        data_dir,
        """SELECT (log_partition, log_offset), after_row.categories FROM book_changes
           WHERE op = 'c' AND after_row IS NOT NULL""",
    )
    suggested = {
        row[:2]: row[3] for row in book_category_suggestions(spark, data_dir).collect()
    }
    assert suggested.keys() == dict(inserts).keys()
    is_correct = [
        suggested[key] == label
        for key, label in inserts
        if label not in (None, "", "None")
    ]
    assert np.mean(is_correct) >= 0.45


def test_out_of_vocabulary_title_gets_most_common_category(spark, tmp_path):
    labeled_titles = [
        ("the moon", "Sky"),
        ("the pot", "Food"),
        ("the pan", "Food"),
        *[("x", "None")] * 3,
    ]
    inventory = [
        {"book_id": str(index), "title": title, "categories": categories, "price": 1}
        for index, (title, categories) in enumerate(labeled_titles)
    ]
    inserts = [
        log_record(
            0,
            offset,
            book_id="new",
            op="c",
            after_row={"title": title, "categories": "Own"},
        )
        for offset, title in enumerate(["The MOON", "x", "", None])
    ]
    data_dir = append_input_files(
        tmp_path, inventory_books=inventory, book_changes=inserts
    )
    rows = book_category_suggestions(spark, data_dir).orderBy("log_offset").collect()
    assert [row.suggested_categories for row in rows] == ["Sky", "Food", "Food", "Food"]


@pytest.mark.parametrize("shop", ["sf0.001", "sf0.1", "awkward"])
def test_segments_are_compact(spark, sample_data, awkward_shop, shop):
    data_dir = awkward_shop if shop == "awkward" else str(sample_data / shop)
    expected_rfm = query_duckdb(
        data_dir,
        """SELECT customer_id, count(*), sum(total_amount),
                  max(max(record_time::DATE)) OVER () - max(record_time::DATE)
           FROM (SELECT DISTINCT ON (purchase_id) * FROM purchases
                 ORDER BY record_time, log_partition, log_offset)
           GROUP BY customer_id""",
    )
    rows = customer_segments(spark, data_dir).collect()
    assert sorted(row[:4] for row in rows) == sorted(expected_rfm)

    features = np.log1p(np.maximum([row[1:4] for row in rows], 0))
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    segments = np.array([row.segment for row in rows])
    assert set(segments) == set(range(5))
    centroids = np.array(
        [features[segments == segment].mean(axis=0) for segment in range(5)]
    )
    nearest = ((features[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
    assert (nearest == segments).mean() >= 0.95
    assert ((features - centroids[segments]) ** 2).sum() <= (features**2).sum() / 2


@pytest.mark.parametrize("rare", [[], [1, 2], [1, 10**9, 10**9 + 10**4, 10**9 + 10**7]])
def test_few_distinct_feature_vectors_get_separate_segments(spark, tmp_path, rare):
    amounts = [500] * 200 + rare
    orders = [
        purchase(0, n, f"p{n}", amount, customer_id=n)
        for n, amount in enumerate(amounts)
    ]
    result = customer_segments(spark, append_input_files(tmp_path, purchases=orders))
    pairs = result.select("ordered_amount", "segment").distinct().collect()
    assert len(pairs) == len({segment for _, segment in pairs}) == len(rare) + 1
