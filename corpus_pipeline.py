"""Pipeline that turns raw documents into a tokenized training mix.

Each stage consumes the full output of the previous one. That output is checkpointed as Parquet in
shared storage before the next stage starts, so losing an executor recomputes only part of a stage.

Every stage except the last preserves its input columns, regardless of their names, and updates
``n_chars`` when a text changes. All stages accept an empty DataFrame.
"""

from pyspark.sql import DataFrame, SparkSession

from quireflow.llm import bpe, jaccard, mixing, quality_rules, secret_scan
from quireflow.llm.documents import read_table
from quireflow.storage import materialize, workspace


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Strip boilerplate lines and drop documents that are short, repetitive or lose too much text.

    Null and empty texts are dropped. Documents with a null source are treated as a single host.
    """
    return quality_rules.clean_documents(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each group of exact and near duplicates.

    Duplicate rows collapse to one. Texts with no words never count as duplicates and are kept.
    """
    return jaccard.drop_near_duplicates(docs)


def remove_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials with a placeholder. All rows are kept, and null texts stay null."""
    return secret_scan.redact_secrets(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source, including the null source, to meet its target.

    Texts with no words are dropped.
    """
    return mixing.mix_documents(docs)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each row's text with its ``token_ids``, token count and round-trip digests.

    All rows are kept. Null and empty texts produce no tokens.
    """
    return (
        bpe.encode_and_decode(docs)
        .withColumns(bpe.digest_columns())
        .drop("text", "decoded")
    )


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("near_duplicates", remove_near_duplicates),
    ("secret_scan", remove_secrets),
    ("source_mix", mix_sources),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``."""
    docs = read_table(spark, sf_dir)
    *intermediate_stages, (final_name, final_transform) = STAGES
    with workspace() as checkpoint:
        for _, transform in intermediate_stages:
            docs = checkpoint(transform(spark, docs, sf_dir))
        return materialize(final_transform(spark, docs, sf_dir), final_name)
