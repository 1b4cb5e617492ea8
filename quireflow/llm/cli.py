"""Command-line interface to apply a corpus operator to a Parquet table and write the result."""

import argparse
import json
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from quireflow.llm import (
    bpe,
    embeddings,
    jaccard,
    licenses,
    mixing,
    quality_rules,
    secret_scan,
    sharding,
    token_counts,
    urls,
)
from quireflow.session import build_session


def _clean(docs: DataFrame, host: str = "source", **limits) -> DataFrame:
    return quality_rules.clean_documents(
        docs, quality_rules.QualityRules(**limits), host
    )


def _mix(docs: DataFrame, **recipe) -> DataFrame:
    return mixing.mix_documents(docs, mixing.Mixture(**recipe))


def _evaluate_urls(
    pages: DataFrame, listed: str | None = None, rules: Sequence = ()
) -> DataFrame:
    spark = pages.sparkSession
    blocklist_df = spark.read.text(listed).toDF("url") if listed else pages.limit(0)
    return urls.judge_urls(
        pages,
        blocklist_df,
        urls.build_rule_table(spark, [urls.UrlRule(*r) for r in rules]),
    )


OPERATORS: dict[str, Callable[..., DataFrame]] = {
    "clean": _clean,
    "link-texts": jaccard.jaccard_join,
    "deduplicate": jaccard.drop_near_duplicates,
    "link-embeddings": embeddings.cosine_join,
    "judge-urls": _evaluate_urls,
    "scan-secrets": secret_scan.scan_secrets,
    "redact-secrets": secret_scan.redact_secrets,
    "scan-licenses": licenses.scan_licenses,
    "mix": _mix,
    "count-tokens": token_counts.count_tokens,
    "encode": bpe.encode_documents,
    "decode": bpe.decode_documents,
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse ``argv`` and run the selected operator."""
    parser = argparse.ArgumentParser(prog="quireflow.llm", description=__doc__)
    parser.add_argument("operator", choices=[*OPERATORS, "shard"])
    parser.add_argument("--input", required=True, help="Parquet file or folder")
    parser.add_argument("--output", required=True, help="new folder for the result")
    parser.add_argument("--master", help="Spark master, unless spark-submit sets one")
    parser.add_argument(
        "--options",
        type=json.loads,
        default={},
        help="the operator's parameters as a JSON object",
    )
    arguments = parser.parse_args(argv)
    df = build_session(arguments.master).read.parquet(arguments.input)
    if arguments.operator == "shard":
        sharding.write_shards(df, arguments.output, **arguments.options)
    else:
        OPERATORS[arguments.operator](df, **arguments.options).write.parquet(
            arguments.output
        )
