"""Tests that approximate results stay within their documented error bounds."""

from collections import Counter
from random import Random

import pytest

from quireflow.plans.browsing.navigation import book_navigation_rank
from quireflow.plans.browsing.sketches import (
    approx_heavy_hitter_books,
    approx_unique_viewers,
)
from quireflow.plans.shipping.delivery import approx_delivery_quantiles
from tests.compare import solve_exact_ranks, query_duckdb
from tests.shops import append_input_files, interaction


@pytest.fixture(params=["sample", "awkward"])
def data_dir(request, sample_data, awkward_shop) -> str:
    return awkward_shop if request.param == "awkward" else str(sample_data / "sf0.1")


def test_unique_viewers_within_error_bound(spark, data_dir):
    expected = query_duckdb(
        data_dir,
        """SELECT categories, record_time::DATE AS day, count(*), count(DISTINCT customer_email)
           FROM interactions WHERE event_type = 'view' AND customer_email <> ''
           GROUP BY GROUPING SETS ((categories, day), (categories))""",
    )
    estimates = {
        row[:3]: row[3] for row in approx_unique_viewers(spark, data_dir).collect()
    }
    assert estimates == pytest.approx(
        {row[:3]: row[3] for row in expected}, rel=0.05, abs=3
    )


def test_delivery_quantiles_within_rank_error_bound(spark, data_dir):
    expected = query_duckdb(
        data_dir,
        """SELECT epoch_ms(arrived)::DATE, list(arrived - dispatched)
           FROM (SELECT min(status_ms) FILTER (status = 'underway') AS dispatched,
                        min(status_ms) FILTER (status = 'delivered') AS arrived
                 FROM shipments GROUP BY packet)
           WHERE arrived - dispatched IS NOT NULL GROUP BY ALL""",
    )
    estimates = {
        row[0]: row[1:] for row in approx_delivery_quantiles(spark, data_dir).collect()
    }
    assert estimates.keys() == dict(expected).keys()
    for day, durations in expected:
        count, *quantiles = estimates[day]
        assert count == len(durations) and quantiles == sorted(quantiles)
        for prob, value in zip((0.5, 0.9, 0.99), quantiles):
            assert value in durations
            assert (
                sum(duration < value for duration in durations)
                <= (prob + 0.005) * count + 1
            )
            assert (
                sum(duration <= value for duration in durations)
                >= (prob - 0.005) * count - 1
            )


def test_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark, tmp_path):
    counts = Counter({f"rare{i}": 1 for i in range(60_000)})
    counts.update(
        {f"near{view_count}": view_count for view_count in range(80, 240, 2)},
        hot=30_000,
    )
    books = list(counts.elements())
    total = counts.total()
    Random(1).shuffle(books)
    views = [interaction(0, offset, "view", book) for offset, book in enumerate(books)]
    for batch in (views[:50_000], [interaction(0, -1, "cart")], views[50_000:]):
        data_dir = append_input_files(tmp_path / "shop", interactions=batch)
        rows = approx_heavy_hitter_books(
            spark, data_dir, str(tmp_path / "home")
        ).collect()

    assert {book for book, n in counts.items() if n >= 0.002 * total} <= {
        row[0] for row in rows
    }
    for book, estimate, total_views in rows:
        assert total_views == total
        assert counts[book] >= 0.001 * total >= abs(estimate - counts[book])


@pytest.mark.parametrize("shop", ["sample", "awkward"])
def test_navigation_rank_approximates_exact_pagerank(
    spark, sample_data, awkward_shop, slicing, shop
):
    data_dir = awkward_shop if shop == "awkward" else str(sample_data / "sf0.01")
    edges = query_duckdb(
        data_dir,
        """SELECT lag(book_id) OVER visit AS source, book_id, 1
           FROM interactions WHERE event_type = 'view' AND customer_email <> ''
           WINDOW visit AS (PARTITION BY customer_email
                            ORDER BY record_time, log_partition, log_offset)
           QUALIFY source <> book_id
               AND epoch_ms(record_time) - lag(epoch_ms(record_time)) OVER visit <= 1800000""",
    )
    scores = dict(book_navigation_rank(spark, data_dir).collect())
    assert scores == pytest.approx(solve_exact_ranks(edges), rel=0.001)
