"""Compare recommendations with brute-force scoring of every book for every visitor."""

from collections import defaultdict
from random import Random

from quireflow.plans.models import recommendations
from quireflow.plans.models.recommendations import (
    popular_books,
    recommend,
    related_books,
)
from quireflow.sources.shop import Shop
from tests.plans import metric_values
from tests.shops import append_input_files, interaction


def test_candidates_are_shuffled_once_and_top_k_matches_brute_force(
    spark, tmp_path, configure, slicing, monkeypatch
):
    configure("spark.sql.adaptive.enabled", "false")
    monkeypatch.setitem(vars(recommendations), "OFFERS_PER_PART", 1000)
    rng = Random(7)
    histories = {f"v{n}": rng.sample(range(200), 12 if n else 120) for n in range(400)}
    visitor_books = [
        (email, str(book)) for email, books in histories.items() for book in books
    ]
    views = [
        interaction(n, n, "view", b, customer_email=e)
        for n, (e, b) in enumerate(visitor_books)
    ]
    interactions = Shop(spark, append_input_files(tmp_path, interactions=views)).read(
        "interactions"
    )
    popularity = dict(popular_books(interactions).collect())
    related_scores = defaultdict(dict)
    for source_book, book, share in related_books(interactions).collect():
        related_scores[source_book][book] = popularity[book] + share

    result = recommend(interactions, 10)
    recs_by_email = defaultdict(list)
    candidate_count = 0
    for row in sorted(result.collect()):
        recs_by_email[row.customer_email].append(row)
    for email, books in histories.items():
        score_maps = [popularity, *[related_scores[str(book)] for book in books]]
        unseen = popularity.keys() - set(map(str, books))
        scores = {
            book: max(score_map.get(book, 0) for score_map in score_maps)
            for book in unseen
        }
        assert [row.score for row in recs_by_email[email]] == sorted(
            scores.values(), reverse=True
        )[:10]
        assert all(row.score == scores[row.book_id] for row in recs_by_email[email])
        candidate_count += sum(
            min(len(score_map), len(books) + 10) for score_map in score_maps
        )
    assert sum(metric_values(result, "shuffleRecordsWritten")) < 1.5 * candidate_count
