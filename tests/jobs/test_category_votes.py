"""Tests for category suggestions against a brute-force vote count. All data is synthetic."""

from collections import Counter
from random import Random

from quireflow.plans.models.categories import suggest_categories, word_votes
from tests.plans import metric_values


def test_prunes_candidates_for_common_words_without_changing_top_category(
    spark, configure
):
    configure("spark.sql.adaptive.enabled", "false")
    rng = Random(5)
    labeled_rows = [(f"the w{rng.randrange(150)}", f"c{n % 100}") for n in range(600)]
    # "runner-up" ranks first for no single word, but has the highest total across all three.
    labeled_rows += [
        (word, label) for word in "xyz" for label in [word] * 4 + ["runner-up"] * 3
    ]
    titles = {f"the w{rng.randrange(150)} w{rng.randrange(170)}" for _ in range(300)}
    titles |= {"the", "x y z unknown"}
    labeled_df = spark.createDataFrame(labeled_rows, "title string, categories string")
    unlabeled_df = spark.createDataFrame([(title,) for title in titles], "title string")
    votes = word_votes(labeled_df).collect()

    def get_top_category(title: str) -> str:
        scores = Counter()
        for word, label, vote in votes:
            if word in title.split():
                scores[label] += vote
        return min(scores, key=lambda label: (-scores[label], label))

    result = suggest_categories(unlabeled_df, labeled_df)
    assert dict(result.collect()) == {
        title: get_top_category(title) for title in titles
    }
    assert get_top_category("x y z unknown") == "runner-up"
    assert max(metric_values(result, "numOutputRows")) < 30 * len(titles)
