"""Load byte-level BPE vocabularies stored in the ``tokenizers`` library format."""

import json
import os
from functools import cache
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from quireflow.llm.pretokens import PreTokenizer, character_classes

DEFAULT_TOKENIZER = "byte_bpe_50k.json"


class Vocabulary(NamedTuple):
    """The tokenizer data that tasks need, as a few arrays bounded by the tokenizer file's size.

    ``tokens`` maps ids to bytes, and ``byte_ids`` maps single bytes to ids. ``merges`` has one row
    of (left, right, merged) ids per rank. ``special_ids`` maps special tokens, which are never
    split, to their ids.
    """

    tokens: pa.Array
    byte_ids: np.ndarray
    merges: np.ndarray
    special_ids: dict[bytes, int]
    pre_tokenizer: PreTokenizer


def load_vocabulary(path: str | None = None) -> Vocabulary:
    """Read a ``tokenizer.json``; by default ``DEFAULT_TOKENIZER`` in ``$TOKENIZER_DIR``.

    Only the process that builds the query needs the file. Tokenizers that would give other ids than
    plain byte-level BPE does are refused.
    """
    return _load(path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER))


@cache
def _load(path: str) -> Vocabulary:
    config = json.loads(Path(path).read_text("utf-8"))
    if unsupported := _unsupported_features(config):
        raise ValueError(
            f"{path} is not plain byte-level BPE: it has {', '.join(unsupported)}"
        )
    ids = config["model"]["vocab"]
    raw_merges = config["model"]["merges"]
    pairs = (pair.split(" ") if isinstance(pair, str) else pair for pair in raw_merges)
    merges = np.array(
        [(ids[a], ids[b], ids[a + b]) for a, b in pairs], np.int32
    ).reshape(-1, 3)
    special_ids = {
        token["content"].encode(): token["id"] for token in config["added_tokens"]
    }

    symbols = _byte_symbols()
    to_bytes = {ord(symbol): byte for byte, symbol in enumerate(symbols)}
    id_to_token = {
        idx: token.translate(to_bytes).encode("latin-1") for token, idx in ids.items()
    }
    id_to_token |= {idx: token for token, idx in special_ids.items()}
    tokens = [id_to_token.get(idx, b"") for idx in range(max(id_to_token) + 1)]
    if not _has_monotonic_ranks(merges, len(tokens)):
        raise ValueError(f"{path} makes a token twice, or merges one before it is made")
    return Vocabulary(
        pa.array(tokens, pa.large_binary()),
        np.array([ids[symbol] for symbol in symbols], np.int32),
        merges,
        special_ids,
        PreTokenizer(*character_classes(), tuple(special_ids)),
    )


def _byte_symbols() -> list[str]:
    """Return the byte-to-Unicode table: visible Latin-1 is unchanged, the rest start at U+0100."""
    remapped = [
        byte for byte in range(256) if byte == 0x20 or not chr(byte).isprintable()
    ]
    return [
        chr(0x100 + remapped.index(byte) if byte in remapped else byte)
        for byte in range(256)
    ]


def _unsupported_features(config: dict) -> list[str]:
    model = config["model"]
    pre_tokenizer = config.get("pre_tokenizer") or {}
    options = [
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    ]
    features = {
        "another model": model.get("type") != "BPE",
        "a normalizer": config.get("normalizer"),
        "another pre-tokenizer": pre_tokenizer.get("type") != "ByteLevel"
        or not pre_tokenizer.get("use_regex", True),
        "add_prefix_space": pre_tokenizer.get("add_prefix_space"),
        **{option: model.get(option) for option in options},
        **{
            option: any(token.get(option) for token in config["added_tokens"])
            for option in ("single_word", "lstrip", "rstrip")
        },
    }
    return [name for name, present in features.items() if present]


def _has_monotonic_ranks(merges: np.ndarray, token_count: int) -> bool:
    """Check that ranks only increase as a word is merged, as they do in a trained vocabulary."""
    ranks = np.arange(len(merges))
    rank_by_token = np.full(token_count, -1)
    rank_by_token[merges[:, 2]] = ranks
    has_unique_outputs = (rank_by_token[merges[:, 2]] == ranks).all()
    return bool(
        has_unique_outputs and (rank_by_token[merges[:, :2]] < ranks[:, None]).all()
    )
