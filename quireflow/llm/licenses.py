"""Licence notice detection using an exact set-similarity join of text blocks and templates.

A *block* ends at a blank line or a line that ends a sentence, so a wrapped notice is not split. Its
*tokens* are its word bigrams. A block matches a template if it contains at least a threshold
fraction of the template's tokens.

Tokens are ordered by corpus frequency, rarest first. A matching block and template must then share
a token in their prefixes (prefix filter), be long enough (length filter), and have enough tokens
left after their first shared one (positional filter). Only pairs that pass all three filters are
intersected (Xiao, Wang, Lin and Yu, "Efficient similarity joins for near duplicate detection",
2008).
"""

import math
import re
from collections.abc import Mapping, Sequence
from fractions import Fraction
from functools import reduce
from itertools import pairwise
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quireflow.llm.documents import (
    KEY,
    ascii_lower,
    fingerprint,
    read_table,
    repartition_small_corpus,
    text_or_empty,
)
from quireflow.llm.license_notices import PHRASES, TEMPLATES, Template
from quireflow.operators.joins import lookup
from quireflow.operators.skew import array_literal
from quireflow.storage import materialize, workspace

THRESHOLD = 0.8
# Matches runs of lowercase ASCII letters, digits and non-ASCII characters.
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
BLOCK_END = r"[.!?\n][ \t\r]*\n"
# The templates are broadcast, so their total token count is capped.
MAX_TEMPLATE_TOKENS = 200_000

_TEMPLATE_SCHEMA = (
    "template int, label string, family string, needed int, wanted array<int>"
)


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    threshold: float = THRESHOLD,
    phrases: Mapping[str, str] = PHRASES,
) -> DataFrame:
    """Return one row per document, with ``n_words`` and the detected licences.

    - ``places``: the starting ``word`` index (0-based) and ``label`` of each phrase occurrence.
    - ``matches``: every ``block`` and ``template`` pair (0-based) with ``containment`` of at least
      ``threshold``. A match is ``best`` unless a template in its family fits the block better.
    - ``labels``: the sorted labels of the phrase occurrences and best matches.
    - ``score``: the highest containment of any match, or 0 if there are none.

    Tied templates all contribute their labels. A null or empty text has no words and yields empty
    lists.
    """
    tokens = [
        {" ".join(pair) for pair in pairwise(_tokenize(tmpl.text))}
        for tmpl in templates
    ]
    if not 0 < threshold <= 1 or not tokens or not all(tokens):
        raise ValueError(
            "it takes a threshold in (0, 1], and templates of two words or more"
        )
    if sum(map(len, tokens)) > MAX_TEMPLATE_TOKENS:
        raise ValueError(
            f"templates may have {MAX_TEMPLATE_TOKENS} tokens; use fewer at once"
        )
    min_containment = Fraction(threshold).limit_denominator(1_000_000)
    min_overlaps = [math.ceil(min_containment * len(token_set)) for token_set in tokens]

    with workspace() as stage:
        scanned = stage(_scan_documents(docs, sorted(set().union(*tokens)), phrases))
        matches = _match_templates(scanned, templates, tokens, min_overlaps)
        quality = F.struct("containment", "overlap")
        is_best = quality == F.max(quality).over(
            Window.partitionBy(*KEY, "block", "family")
        )
        match = F.struct("block", "template", "label", "containment", "best")
        matches = (
            matches.withColumn("best", is_best)
            .groupBy(*KEY)
            .agg(F.sort_array(F.collect_list(match)).alias("matches"))
        )
        joined = lookup(scanned.drop("blocks"), matches, KEY)
        joined = joined.withColumn("matches", F.coalesce("matches", F.array()))
        labels = F.array_union(
            "places.label", F.filter("matches", lambda m: m.best).label
        )
        score = F.coalesce(F.array_max("matches.containment"), F.lit(0.0))
        labelled = joined.withColumns({"labels": F.sort_array(labels), "score": score})
        return materialize(labelled, "licenses")


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's licence labels from phrase and template matches."""
    return scan_licenses(repartition_small_corpus(read_table(spark, data_dir))).select(
        "doc_id",
        "n_words",
        F.size("places").cast("long").alias("n_base"),
        F.array_min("places.word").cast("long").alias("first_word"),
        F.array_max("places.word").cast("long").alias("last_word"),
        F.array_join(F.sort_array(F.array_distinct("places.label")), ",").alias(
            "base_labels"
        ),
        F.array_join("labels", ",").alias("labels"),
        "score",
    )


def _tokenize(text: str) -> list[str]:
    return re.findall(WORD, text.encode().lower().decode())


def _scan_documents(
    docs: DataFrame, vocab: list[str], phrases: Mapping[str, str]
) -> DataFrame:
    """Extract word counts, phrase positions and block tokens in a single pass over the texts.

    Tokens that appear in no template cannot contribute to containment and are dropped.
    """

    def tokenize_block(words: Column, block_index: Column) -> Column:
        bigrams = F.transform(
            words, lambda w, i: F.concat(w, F.lit(" "), F.get(words, i + 1))
        )
        tokens = F.array_distinct(F.filter(bigrams, lambda bigram: bigram.isin(vocab)))
        return F.struct(block_index.alias("block"), tokens.alias("tokens"))

    blocks = F.split(ascii_lower(text_or_empty()), BLOCK_END)
    blocks = F.transform(
        blocks, lambda block: F.regexp_extract_all(block, F.lit(WORD), 0)
    )
    empty_array = F.array().cast("array<struct<word int, label string>>")
    hits = [
        _find_phrase_positions(_tokenize(phrase), label)
        for phrase, label in phrases.items()
    ]
    token_blocks = F.filter(
        F.transform("blocks", tokenize_block), lambda b: F.size(b.tokens) > 0
    )
    return (
        docs.select("doc_id", fingerprint(), blocks.alias("blocks"))
        .withColumn("words", F.flatten("blocks"))
        .select(
            *KEY,
            F.size("words").cast("long").alias("n_words"),
            F.sort_array(F.concat(empty_array, *hits)).alias("places"),
            token_blocks.alias("blocks"),
        )
    )


def _find_phrase_positions(phrase: list[str], label: str) -> Column:
    def matches_at(start: Column) -> Column:
        return reduce(
            and_, [F.get("words", start + i) == word for i, word in enumerate(phrase)]
        )

    starts = F.filter(F.sequence(F.lit(0), F.size("words") - 1), matches_at)
    hits = F.transform(
        starts, lambda i: F.struct(i.alias("word"), F.lit(label).alias("label"))
    )
    return F.when(F.array_contains("words", phrase[0]), hits).otherwise(F.array())


def _match_templates(
    docs: DataFrame,
    templates: Sequence[Template],
    tokens: list[set[str]],
    min_overlaps: list[int],
) -> DataFrame:
    """Return every (block, template) pair whose ``overlap`` meets the template's minimum."""
    blocks = docs.select(*KEY, F.inline("blocks"))
    frequency = dict(
        blocks.select(F.explode("tokens")).groupBy("col").count().collect()
    )
    vocab = sorted(
        set().union(*tokens), key=lambda token: (frequency.get(token, 0), token)
    )
    rank_by_token = {token: rank for rank, token in enumerate(vocab)}
    records = [
        {
            "template": i,
            "label": tmpl.label,
            "family": tmpl.family,
            "needed": min_overlaps[i],
        }
        | {"wanted": sorted(rank_by_token[token] for token in tokens[i])}
        for i, tmpl in enumerate(templates)
    ]

    def explode_prefix(ranks_col: str, min_overlap: Column | int) -> Column:
        return F.posexplode(F.slice(ranks_col, 1, F.size(ranks_col) - min_overlap + 1))

    one_row = docs.sparkSession.range(1)
    ranks = one_row.select(
        F.posexplode(array_literal(vocab, "array<string>")).alias("rank", "token")
    )
    index = one_row.select(
        F.inline(array_literal(records, f"array<struct<{_TEMPLATE_SCHEMA}>>"))
    )
    prefixes = index.select(
        "template",
        "needed",
        F.size("wanted").alias("wanted_size"),
        explode_prefix("wanted", F.col("needed")).alias("wanted_at", "rank"),
    )

    length_filter = F.size("held") >= F.col("needed")
    remaining = F.least(
        F.size("held") - F.col("held_at"), F.col("wanted_size") - F.col("wanted_at")
    )
    shared = F.array_intersect("held", "wanted")
    return (
        blocks.filter(F.size("tokens") >= min(min_overlaps))
        .select(*KEY, "block", F.explode("tokens").alias("token"))
        .join(F.broadcast(ranks), "token")
        .groupBy(*KEY, "block")
        .agg(F.sort_array(F.collect_set("rank")).alias("held"))
        .select("*", explode_prefix("held", min(min_overlaps)).alias("held_at", "rank"))
        .join(F.broadcast(prefixes), "rank")
        .filter(length_filter & (remaining >= F.col("needed")))
        .join(F.broadcast(index.drop("needed")), "template")
        # Deduplicate pairs that join on several tokens by keeping only the first shared token.
        .filter(
            (F.size(shared) >= F.col("needed")) & (F.array_min(shared) == F.col("rank"))
        )
        .withColumn("overlap", F.size(shared))
        .withColumn("containment", F.col("overlap") / F.col("wanted_size"))
    )
