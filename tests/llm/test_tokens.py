"""Tests that BPE encoding, decoding and token counts match the tokenizers library."""

import json
import os
import random
from hashlib import sha256
from itertools import product
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from quireflow.llm import bpe, token_counts
from quireflow.llm.vocabulary import DEFAULT_TOKENIZER, load_vocabulary
from tests.llm.corpora import (
    assert_same_rows,
    documents,
    edge_case_rows,
    load_sample_rows,
    write_documents,
    to_tuples,
)
from tests.plans import get_plan_text

FRAGMENTS = [
    *"'stmd \n\ta1!é中😀\x00\x1c\x85\xa0",
    *[
        "re",
        "ll",
        "ve",
        "  ",
        "aaaa",
        "==",
        "<|endoftext|>",
        "<|",
        "endoftext|>",
        "the",
        "'S",
    ],
]
TEXTS = st.lists(
    st.lists(st.sampled_from(FRAGMENTS)).map("".join) | st.text(), min_size=1
)


def tokenizer_file(name: str = DEFAULT_TOKENIZER) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module")
def library() -> Tokenizer:
    return Tokenizer.from_file(tokenizer_file())


@pytest.fixture(scope="module")
def codec() -> bpe.TrieCodec:
    return bpe.TrieCodec(load_vocabulary())


@pytest.fixture(scope="module")
def corpus(sample_data, tmp_path_factory, library) -> tuple[str, list[tuple]]:
    """Write a test corpus and return its directory and (doc_id, text, reference token IDs) rows."""
    long_word = "".join(random.Random(0).choices("abcdefghijklmnop", k=50_000))
    texts = [long_word, " " * 20_001, "=" * 777, "a<|endoftext|> <|endoftext|>'s"]
    texts += [" a" * 1024, " a" * 1025]
    rows = [
        *load_sample_rows(sample_data / "sf0.001"),
        *edge_case_rows(),
        *enumerate(texts, 5000),
    ]
    encoded = [(n, text or "", library.encode(text or "").ids) for n, text, *_ in rows]
    return write_documents(tmp_path_factory.mktemp("tokens"), rows), encoded


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def test_token_digests_match_reference_without_shuffle(spark, corpus, library):
    data_dir, encoded = corpus
    result = bpe.token_digests(spark, data_dir)
    expected = [
        (
            doc_id,
            len(ids),
            digest(",".join(map(str, ids))),
            digest(library.decode(ids, False)),
        )
        for doc_id, _, ids in encoded
    ]
    assert_same_rows(result, expected)
    assert "Exchange" not in get_plan_text(result)
    assert get_plan_text(result).count("in_pieces(") == 1


def test_token_counts_match_reference_without_shuffle(spark, corpus):
    data_dir, encoded = corpus
    result = token_counts.document_token_counts(spark, data_dir)
    expected = [
        (n, len(text.encode()), len(ids), len(ids) > 1024) for n, text, ids in encoded
    ]
    assert_same_rows(result, expected)
    assert "Exchange" not in get_plan_text(result)
    assert get_plan_text(result).count("in_pieces(") == 1


def test_encode_decode_round_trip(spark):
    rows = edge_case_rows()
    decoded = bpe.decode_documents(
        bpe.encode_documents(documents(spark, rows)).repartition(2)
    )
    expected = [(doc_id, text or "", "mine") for doc_id, text, _ in rows]
    assert_same_rows(decoded.select("doc_id", "decoded", "row"), expected)


def test_handles_empty_input(spark):
    for transform in (
        bpe.encode_documents,
        bpe.encode_and_decode,
        token_counts.count_tokens,
    ):
        assert transform(documents(spark, [])).collect() == []


def test_invalid_utf8_is_encoded_as_replacement_character(spark, library):
    # Synthetic text with a deliberately invalid UTF-8 byte.
    docs = spark.sql("SELECT CAST(X'61FF62' AS STRING) AS text")
    assert to_tuples(bpe.encode_documents(docs).select("token_ids")) == [
        (library.encode("a\ufffdb").ids,)
    ]


@settings(deadline=None, max_examples=150)
@given(TEXTS)
def test_encode_matches_reference_for_arbitrary_text(codec, library, texts):
    encoded = codec.encode(pa.array(texts))
    assert encoded.to_pylist() == [library.encode(text).ids for text in texts]
    assert codec.decode(encoded).to_pylist() == texts


@settings(deadline=None)
@given(
    st.lists(st.lists(st.integers(0, 255) | st.integers(50_200, 50_300)), min_size=1)
)
def test_decode_matches_reference_for_arbitrary_ids(codec, library, id_lists):
    decoded = codec.decode(
        pa.array([*id_lists, None, [None, -1]], pa.list_(pa.int32()))
    )
    assert decoded.to_pylist() == [
        *(library.decode(ids, False) for ids in id_lists),
        "",
        "",
    ]


def test_trie_stores_shared_prefixes_once():
    trie = bpe.WordTrie.of(pa.array([b"tone", b"to", b"a", b"ten", b"ton"]))
    assert trie.labels.tobytes() == b"atenone"
    assert trie.depths.tolist() == [1, 1, 2, 3, 2, 3, 4]
    assert trie.ends_word.tolist() == [True, False, False, True, True, True, True]


def write_tokenizer_with_merges(output_dir: Path, merges: list[tuple[str, str]]) -> str:
    """Write a tokenizer file with only the given hand-written merges and return its path."""
    config = json.loads(Path(tokenizer_file()).read_text("utf-8"))
    base_tokens = [token for token in config["model"]["vocab"] if len(token) == 1]
    tokens = base_tokens + [left + right for left, right in merges]
    config["model"] |= {
        "vocab": {token: n for n, token in enumerate(tokens)},
        "merges": merges,
    }
    (output_dir / "tokenizer.json").write_text(
        json.dumps(config | {"added_tokens": []})
    )
    return str(output_dir / "tokenizer.json")


def test_single_token_strings_excludes_unreachable_vocabulary_entries(spark, tmp_path):
    merges = [
        ("b", "c"),
        ("a", "b"),
        ("ab", "c"),
        ("a", "a"),
        ("a", "aa"),
        ("aa", "aa"),
        ("c", "ab"),
    ]
    path = write_tokenizer_with_merges(tmp_path, merges)
    codec = bpe.TrieCodec(load_vocabulary(path))
    reference_tokenizer = Tokenizer.from_file(path)
    single_tokens = {
        token
        for token in token_counts.single_token_strings(codec).to_pylist()
        if len(token) > 1
    }
    assert single_tokens == {b"bc", b"ab", b"aa", b"aaaa", b"cab"}

    words = [
        "".join(letters)
        for length in range(8)
        for letters in product("abc", repeat=length)
    ]
    expected = [reference_tokenizer.encode(word).ids for word in words]
    assert codec.encode(pa.array(words)).to_pylist() == expected
    counts = token_counts.count_tokens(documents(spark, list(enumerate(words))), path)
    assert_same_rows(
        counts.select("doc_id", "n_tokens"), list(enumerate(map(len, expected)))
    )


def test_rejects_unsupported_tokenizers(tmp_path):
    with pytest.raises(ValueError, match="end_of_word_suffix"):
        load_vocabulary(tokenizer_file("word_bpe_49k.json"))
    with pytest.raises(ValueError, match="before it is made"):
        load_vocabulary(
            write_tokenizer_with_merges(tmp_path, [("ab", "c"), ("a", "b")])
        )
