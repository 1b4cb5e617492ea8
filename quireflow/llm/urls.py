"""URL filtering with a blocklist and allow/block rules for domains and path prefixes.

Blocklisted URLs and rules are combined into one lookup table keyed by ``entry``. Each page expands
to a few lookup keys: its canonical URL and every combination of parent domain and directory prefix.
A blocked Bloom filter drops nearly all of these keys before the shuffle. An exact hash join then
removes the false positives, so the blocklist can be of any size.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quireflow.llm.bloom import MAX_BLOCKS, BlockedBloomFilter
from quireflow.llm.documents import ascii_lower
from quireflow.operators.joins import lookup
from quireflow.operators.skew import array_literal
from quireflow.storage import materialize, workspace

# Query parameters that identify the traffic source rather than the page.
TRACKING_PARAMETERS = ("utm_[a-z]+", "ref", "gclid", "fbclid", "msclkid")

# A host cannot contain this character, so blocklist keys never collide with rule keys.
_BLOCKLIST_MARKER = "#"


class UrlRule(NamedTuple):
    """A rule to ``allow`` or ``block`` the prefix ``path`` on ``host`` and its subdomains."""

    action: str
    host: str
    path: str = ""


def build_rule_table(spark: SparkSession, rules: Sequence[UrlRule]) -> DataFrame:
    """Convert a small list of rules to the DataFrame that ``judge_urls`` expects."""
    if invalid_actions := {rule.action for rule in rules} - {"allow", "block"}:
        raise ValueError(f"a rule can allow or block, but not {invalid_actions.pop()}")
    rows = [rule._asdict() for rule in rules]
    return spark.range(1).select(
        F.inline(
            array_literal(
                rows, "array<struct<action string, host string, path string>>"
            )
        )
    )


def extract_host(url: Column) -> Column:
    """Extract the ASCII-lowercased host, between the first ``://`` and ``/``, ``?`` or ``#``."""
    return ascii_lower(_extract_part(url, "://([^/?#]*)"))


def extract_path(url: Column) -> Column:
    """Extract the path, between the host and ``?`` or ``#``."""
    return _extract_part(url, "://[^/?#]*([^?#]*)")


def canonical_url(url: Column) -> Column:
    """Normalize a URL to its canonical form, or return null if it has no host.

    Removes the scheme, user info, default port, ``www.``, trailing slash, tracking parameters and
    fragment, and sorts the remaining query parameters.
    """
    host = F.regexp_replace(
        extract_host(url), r"\A(?:[^@]*@)?(?:www\.)?|\.?(?::80|:443)?\z", ""
    )
    tracking = rf"\A(?:(?:{'|'.join(TRACKING_PARAMETERS)})=|\z)"
    parameters = F.split(_extract_part(url, r"://[^?#]*\??([^#]*)"), "&")
    query = F.array_join(
        F.sort_array(F.filter(parameters, lambda p: ~p.rlike(tracking))), "&"
    )
    base_url = F.concat(host, F.rtrim(extract_path(url), F.lit("/")))
    return F.when(
        extract_host(url) != "", F.concat_ws("?", base_url, F.nullif(query, F.lit("")))
    )


def judge_urls(
    pages: DataFrame,
    blocklist: DataFrame,
    rules: DataFrame,
    max_filter_blocks: int = MAX_BLOCKS,
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict`` and ``listed`` columns to each page.

    ``pages`` has ``page_id`` and ``url``, ``blocklist`` has the ``url`` of each blocked page, and
    ``rules`` has the ``UrlRule`` fields. The longest matching rule applies, and ``block`` wins
    ties. If no rule matches, a page is blocked only when its canonical URL is in the blocklist.

    A URL that is null or has no ``://`` gets an empty host and path and is allowed. Such URLs in
    the blocklist are ignored, as are rules without a host. Duplicate pages are preserved.
    """
    with workspace() as stage:
        entries = stage(_entries(blocklist, rules))
        stats = F.count("*"), F.max("labels"), F.max("folders")
        entry_count, max_labels, max_depth = entries.agg(*stats).first()
        bloom = BlockedBloomFilter.of(entries, "entry", entry_count, max_filter_blocks)
        lookup_keys = _expand_lookup_keys(
            pages.select("url"), max_labels or 0, max_depth or 0
        )
        candidates = stage(bloom.possible_hits(lookup_keys, "entry").distinct())

        is_listed = F.col("rule").isNull()
        precedence = F.when(~is_listed, F.struct(F.length("rule"), "action", "rule"))
        matches = materialize(
            lookup(
                candidates,
                entries.hint("shuffle_hash"),
                ["entry"],
                "inner",
                salt_by=["url"],
            )
            .filter(is_listed | extract_path(F.col("url")).startswith(F.col("path")))
            .groupBy("url")
            .agg(F.max(precedence).alias("best"), F.max(is_listed).alias("hit")),
            "urls",
        )

    rows = pages.select("page_id", "url", F.struct("*").alias("row"))
    is_listed = F.coalesce("hit", F.lit(False))
    annotated_row = (
        F.col("row")
        .withField("host", extract_host(F.col("url")))
        .withField("path", extract_path(F.col("url")))
        .withField("rule", F.col("best.rule"))
        .withField(
            "verdict",
            F.coalesce("best.action", F.when(is_listed, "block"), F.lit("allow")),
        )
        .withField("listed", is_listed)
    )
    joined = lookup(rows, matches, ["url"], salt_by=["page_id"])
    return joined.select(annotated_row.alias("row")).select("row.*")


def _extract_part(url: Column, pattern: str) -> Column:
    return F.regexp_extract(F.coalesce(url, F.lit("")), pattern, 1)


def _count_char(text: Column, character: str) -> Column:
    return F.length(text) - F.length(F.replace(text, F.lit(character)))


def _path_prefix(path: Column, depth: Column) -> Column:
    """Return the path up to and including its ``depth``-th slash."""
    prefix = F.call_function("substring_index", path, F.lit("/"), depth)
    return F.when(depth > 0, F.concat(prefix, F.lit("/"))).otherwise("")


def _entries(blocklist: DataFrame, rules: DataFrame) -> DataFrame:
    """Combine the blocklist and rules into one lookup table.

    A rule is keyed by its host and directory prefix; the rest of its path is checked after joining.
    """
    host = ascii_lower(F.col("host"))
    path = F.coalesce("path", F.lit(""))
    rule_entries = rules.filter(host != "").select(
        F.concat(host, _path_prefix(path, _count_char(path, "/"))).alias("entry"),
        F.concat(host, path).alias("rule"),
        "action",
        path.alias("path"),
        (_count_char(host, ".") + 1).alias("labels"),
        _count_char(path, "/").alias("folders"),
    )
    url_entries = blocklist.filter(extract_host(F.col("url")) != "").select(
        F.concat(F.lit(_BLOCKLIST_MARKER), canonical_url(F.col("url"))).alias("entry")
    )
    return rule_entries.unionByName(url_entries, allowMissingColumns=True).distinct()


def _expand_lookup_keys(urls: DataFrame, max_labels: int, max_depth: int) -> DataFrame:
    """Explode each ``url`` into its candidate ``entry`` keys, up to the maximum rule depth."""
    url = F.col("url")
    host = F.col("host")
    path = F.col("path")
    labels = F.sequence(
        F.lit(1), F.least(_count_char(host, ".") + 1, F.lit(max(max_labels, 1)))
    )
    depths = F.sequence(F.lit(0), F.least(_count_char(path, "/"), F.lit(max_depth)))

    def build_domain_keys(label_count: Column) -> Column:
        domain = F.call_function("substring_index", host, F.lit("."), -label_count)
        return F.transform(
            depths, lambda depth: F.concat(domain, _path_prefix(path, depth))
        )

    blocklist_key = F.concat(F.lit(_BLOCKLIST_MARKER), canonical_url(url))
    entries = F.array_append(
        F.flatten(F.transform(labels, build_domain_keys)), blocklist_key
    )
    parsed = urls.select(
        "url", extract_host(url).alias("host"), extract_path(url).alias("path")
    )
    return parsed.filter(host != "").select("url", F.explode(entries).alias("entry"))
