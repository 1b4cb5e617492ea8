"""Byte-level BPE encoding and decoding. Encoding traverses a trie of the distinct words.

Removing the last token of an encoding gives the encoding of the remaining prefix. A word's encoding
is therefore determined by the last token of each prefix, which can be derived from the last tokens
of shorter prefixes. A depth-first traversal tracks these along the current path, so each shared
prefix is encoded only once. Each task processes a few megabytes at a time, without a shuffle.
"""

import math
from functools import cached_property
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quireflow.llm.arrays import (
    as_lists,
    as_strings,
    as_structs,
    flatten_strings,
    flatten_lists,
    lengths_to_offsets,
    offsets_to_row_indices,
    chunked_udf,
)
from quireflow.llm.documents import read_table, repartition_small_corpus, text_or_empty
from quireflow.llm.vocabulary import Vocabulary, load_vocabulary

MAX_CACHED_PAIRS = 300_000

_NO_MERGE = -1


def encode_documents(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Add a ``token_ids`` column by encoding the full text with the ``tokenizer`` file.

    Ids match the ``tokenizers`` library: special tokens in the text map to their ids, and none are
    added. Null and empty texts produce no tokens. Invalid UTF-8 bytes are treated as U+FFFD.
    """
    encode_udf = chunked_udf(TrieCodec(load_vocabulary(tokenizer)).encode, "array<int>")
    return docs.withColumn("token_ids", encode_udf(F.make_valid_utf8(text_or_empty())))


def decode_documents(rows: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Add a ``decoded`` column with the text of ``token_ids``, including special tokens.

    Null lists, null ids and unknown ids decode to empty text. Truncated characters become U+FFFD.
    """
    decode_udf = chunked_udf(
        TrieCodec(load_vocabulary(tokenizer)).decode, "string", 1 << 20
    )
    return rows.withColumn("decoded", decode_udf(F.col("token_ids")))


def encode_and_decode(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Add the ``token_ids`` and ``decoded`` columns using a single Python UDF."""
    codec = TrieCodec(load_vocabulary(tokenizer))

    def round_trip(texts: pa.Array) -> pa.Array:
        token_ids = codec.encode(texts)
        return as_structs(token_ids=token_ids, decoded=codec.decode(token_ids))

    codec_udf = chunked_udf(round_trip, "token_ids array<int>, decoded string")
    return docs.withColumn(
        "token_ids", codec_udf(F.make_valid_utf8(text_or_empty()))
    ).withColumns(
        {
            "token_ids": F.col("token_ids.token_ids"),
            "decoded": F.col("token_ids.decoded"),
        }
    )


def digest_columns() -> dict[str, Column]:
    """Return token count and checksum columns for comparing encoded and decoded output."""
    return {
        "n_tokens": F.size("token_ids").cast("long"),
        "ids_sha256": F.sha2(
            F.concat_ws(",", F.col("token_ids").cast("array<string>")), 256
        ),
        "decoded_sha256": F.sha2("decoded", 256),
    }


def token_digests(
    spark: SparkSession, data_dir: str, tokenizer: str | None = None
) -> DataFrame:
    """Return each document's token count and the SHA-256 of its token ids and decoded text."""
    df = encode_and_decode(
        repartition_small_corpus(read_table(spark, data_dir)), tokenizer
    )
    return df.select(
        "doc_id", *[expr.alias(name) for name, expr in digest_columns().items()]
    )


class WordTrie(NamedTuple):
    """A trie stored as arrays in depth-first order, with each node's incoming byte and depth.

    ``ends_word`` marks terminal nodes. ``words`` holds their input indices in traversal order.
    """

    labels: np.ndarray
    depths: np.ndarray
    ends_word: np.ndarray
    words: np.ndarray

    @classmethod
    def of(cls, words: pa.Array) -> Self:
        """Build a trie by inserting distinct words in sorted order.

        Each word adds nodes for the bytes after its common prefix with the previous word.
        """
        order = pc.sort_indices(words).to_numpy()
        data, offsets = flatten_strings(words.take(order))
        word_idx = offsets_to_row_indices(offsets)
        pos = np.arange(len(data))
        lengths = np.diff(offsets)
        depths = pos - offsets[word_idx] + 1
        previous_length = np.append(0, lengths)[word_idx]
        is_mismatch = (depths > previous_length) | (data != data[pos - previous_length])
        cumulative_mismatches = lengths_to_offsets(is_mismatch)
        is_new = cumulative_mismatches[1:] > cumulative_mismatches[offsets[word_idx]]
        return cls(
            data[is_new], depths[is_new], (depths == lengths[word_idx])[is_new], order
        )


class TrieCodec:
    """BPE encoder and decoder for Arrow columns. Lookup tables are built lazily inside tasks."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text as a list of token ids."""
        words, word_indices, offsets = self.vocabulary.pre_tokenizer.split(texts)
        ids, word_offsets = flatten_lists(self.encode_words(words).take(word_indices))
        return as_lists(ids, word_offsets[offsets])

    def encode_words(self, words: pa.Array) -> pa.Array:
        """Encode each of the distinct pre-tokens in ``words`` as a list of token ids."""
        trie = WordTrie.of(words)
        special_ids = self.vocabulary.special_ids
        special_encodings = pa.array(
            [[id_] for id_ in special_ids.values()], pa.list_(pa.int32())
        )
        special_idx = (
            pc.index_in(words, pa.array(special_ids, words.type))
            .fill_null(-1)
            .to_numpy()
        )
        trie_idx = np.argsort(trie.words[::-1])
        encodings = pa.concat_arrays([self._walk_backwards(trie), special_encodings])
        return encodings.take(
            np.where(special_idx < 0, trie_idx, len(words) + special_idx)
        )

    def decode(self, token_ids: pa.Array) -> pa.Array:
        """Decode each list of token ids to text."""
        tokens = self.vocabulary.tokens
        ids = token_ids.flatten().fill_null(-1).to_numpy()
        valid_ids = pa.array(ids, mask=(ids < 0) | (ids >= len(tokens)))
        data, offsets = flatten_strings(tokens.take(valid_ids).fill_null(b""))
        row_offsets = lengths_to_offsets(
            token_ids.value_lengths().fill_null(0).to_numpy()
        )
        texts = as_strings(data, offsets[row_offsets]).to_pylist()
        return pa.array([text.decode(errors="replace") for text in texts], pa.string())

    def _walk_backwards(self, trie: WordTrie) -> pa.Array:
        """Return the encodings of the trie's words in reverse traversal order."""
        merge_cache = self._joins
        token_lengths = self._token_lengths
        last_token = [_NO_MERGE] * (int(trie.depths.max(initial=0)) + 1)
        ids, offsets = [], [0]
        byte_ids = self.vocabulary.byte_ids[trie.labels].tolist()
        for token, depth, ends_word in zip(
            byte_ids, trie.depths.tolist(), trie.ends_word.tolist()
        ):
            start = depth - 1
            while (
                start and (merged := merge_cache[last_token[start], token]) != _NO_MERGE
            ):
                token = merged
                start = depth - token_lengths[token]
            last_token[depth] = token
            if ends_word:
                while depth:
                    ids.append(token := last_token[depth])
                    depth -= token_lengths[token]
                offsets.append(len(ids))
        return as_lists(
            np.array(ids[::-1], np.int32), len(ids) - np.array(offsets[::-1])
        )

    @cached_property
    def _joins(self) -> "_Joins":
        return _Joins(self.vocabulary.merges)

    @cached_property
    def _token_lengths(self) -> list[int]:
        return pc.binary_length(self.vocabulary.tokens).to_numpy().tolist()


class _Joins(dict):
    """Cache mapping ``(previous, token)`` to the resulting merged token, or ``_NO_MERGE``.

    ``previous`` is the last token of the preceding prefix. As merges are applied, that prefix ends
    in a byte, then in each larger token on the right spine of the merge tree of ``previous``.
    ``token`` merges with the first of these suffixes whose merge with it outranks the merge that
    would otherwise consume the suffix. Ties go to the leftmost merge.
    """

    def __init__(self, merges: np.ndarray):
        ranked = list(enumerate(merges.tolist()))
        self.merge_of = {
            (left, right): (rank, merged) for rank, (left, right, merged) in ranked
        }
        self.origin_of = {merged: (rank, right) for rank, (_, right, merged) in ranked}

    def __missing__(self, pair: tuple[int, int]) -> int:
        (suffix, token), parent_rank, result = pair, math.inf, _NO_MERGE
        while suffix != _NO_MERGE:
            rank, merged = self.merge_of.get((suffix, token), (math.inf, _NO_MERGE))
            if rank < parent_rank:
                result = merged
            parent_rank, suffix = self.origin_of.get(suffix, (0, _NO_MERGE))
        if len(self) >= MAX_CACHED_PAIRS:
            self.clear()
        self[pair] = result
        return result
