"""Compute exact token counts without materializing the tokens.

Most pre-tokens in typical text encode to a single token. Vocabulary membership does not guarantee
this, since BPE merges may segment a string differently, so every vocabulary string is verified once
up front. Pre-tokens that match a verified string count as one token, and BPE runs only on the
remaining distinct pre-tokens.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quireflow.llm.arrays import (
    flatten_strings,
    lengths_to_offsets,
    chunked_udf,
    run_offsets,
)
from quireflow.llm.bpe import TrieCodec
from quireflow.llm.documents import read_table, repartition_small_corpus, text_or_empty
from quireflow.llm.vocabulary import Vocabulary, load_vocabulary

CONTEXT_TOKENS = 1024

# Vectorized BPE takes one pass per merge, so longer words use the linear-time encoder.
MAX_VECTORIZED_BYTES = 48


def count_tokens(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Add ``n_tokens``, the token count of the full text using the ``tokenizer`` file.

    Each special token in the text counts as one, and none are added. A null or empty text has 0
    tokens. Invalid UTF-8 bytes are treated as U+FFFD. Does not trigger a shuffle.
    """
    codec = TrieCodec(load_vocabulary(tokenizer))
    single_tokens = single_token_strings(codec)

    def count_chunk_tokens(texts: pa.Array) -> pa.Array:
        words, word_indices, offsets = codec.vocabulary.pre_tokenizer.split(texts)
        unmatched = np.flatnonzero(pc.invert(pc.is_in(words, single_tokens)))
        counts = np.ones(len(words), np.int64)
        counts[unmatched] = count_merged_tokens(words.take(unmatched), codec)
        return pa.array(np.diff(lengths_to_offsets(counts[word_indices])[offsets]))

    return docs.withColumn(
        "n_tokens",
        chunked_udf(count_chunk_tokens, "bigint")(F.make_valid_utf8(text_or_empty())),
    )


def document_token_counts(
    spark: SparkSession,
    data_dir: str,
    tokenizer: str | None = None,
    limit: int = CONTEXT_TOKENS,
) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds ``limit`` tokens."""
    return count_tokens(
        repartition_small_corpus(read_table(spark, data_dir)), tokenizer
    ).select(
        "doc_id",
        F.octet_length(text_or_empty()).cast("long").alias("n_bytes"),
        "n_tokens",
        (F.col("n_tokens") > limit).alias("over_limit"),
    )


def single_token_strings(codec: TrieCodec) -> pa.Array:
    """Return the strings guaranteed to encode to one token when they form a whole pre-token."""
    tokens = pc.unique(codec.vocabulary.tokens)
    special_tokens = pa.array(codec.vocabulary.special_ids, tokens.type)
    return pa.concat_arrays(
        [tokens.filter(count_merged_tokens(tokens, codec) == 1), special_tokens]
    )


def count_merged_tokens(words: pa.Array, codec: TrieCodec) -> np.ndarray:
    """Return the token count of each of the distinct ``words`` after applying all BPE merges."""
    lengths = pc.binary_length(words).to_numpy().astype(np.int64)
    is_short = lengths <= MAX_VECTORIZED_BYTES
    lengths[is_short] = _merge_vectorized(words.filter(is_short), codec.vocabulary)
    if not is_short.all():
        lengths[~is_short] = (
            codec.encode_words(words.filter(~is_short)).value_lengths().to_numpy()
        )
    return lengths


def _merge_vectorized(words: pa.Array, vocabulary: Vocabulary) -> np.ndarray:
    """Apply BPE merges to all words at once and return their token counts.

    Each pass merges the leftmost lowest-ranked pair in every active word. Words with no mergeable
    pair leave the active set.
    """
    left, right, merged_ids = vocabulary.merges.T.astype(np.int64)
    pairs = pa.array(left << 32 | right)
    no_merge = len(merged_ids)
    data, offsets = flatten_strings(words)
    symbols = vocabulary.byte_ids[data].astype(np.int64)
    counts = np.diff(offsets)
    active = np.flatnonzero(counts)
    while len(active):
        lengths = counts[active]
        offsets = lengths_to_offsets(lengths)
        ranks = pc.index_in(symbols << 32 | np.roll(symbols, -1), pairs).fill_null(
            no_merge
        )
        ranks = ranks.to_numpy().copy()
        ranks[offsets[1:] - 1] = no_merge
        min_ranks = np.minimum.reduceat(ranks, offsets[:-1])

        keep_mask = np.repeat(min_ranks < no_merge, lengths)
        candidates = np.flatnonzero(
            keep_mask & (ranks == np.repeat(min_ranks, lengths))
        )
        leftmost = candidates[
            run_offsets(np.searchsorted(offsets, candidates, "right"))[:-1]
        ]
        symbols[leftmost] = merged_ids[ranks[leftmost]]
        keep_mask[leftmost + 1] = False
        symbols = symbols[keep_mask]
        active = active[min_ranks < no_merge]
        counts[active] -= 1
    return counts
