"""Working on Arrow columns with NumPy inside tasks, a bounded piece at a time.

A column of strings or lists is handled as one flat array of values and the ``offsets`` at which
its rows begin, with the end of the last row as a final offset.
"""

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

# Bytes of text, or items of lists, that are worked on at once. Only a single row can exceed this.
CHUNK_SIZE = 4 << 20


def chunked_udf(
    compute: Callable[[pa.Array], pa.Array],
    result_type: str,
    piece_size: int = CHUNK_SIZE,
) -> Callable[[Column], Column]:
    """A column function that runs ``compute`` on strings or lists, one result for each row."""

    @F.arrow_udf(result_type)
    def in_pieces(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield from map(compute, iter_chunks(batch, piece_size))

    return in_pieces


def iter_chunks(column: pa.Array, piece_size: int = CHUNK_SIZE) -> Iterator[pa.Array]:
    """Consecutive slices of whole rows, each of about ``piece_size`` bytes or list items."""
    measure = (
        pc.list_value_length if pa.types.is_list(column.type) else pc.binary_length
    )
    starts = lengths_to_offsets(measure(column).fill_null(0).to_numpy())[:-1]
    for start, end in pairwise(run_offsets(starts // piece_size).tolist()):
        yield column.slice(start, end - start)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """The offsets of rows with these lengths."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def run_offsets(values: np.ndarray) -> np.ndarray:
    """The offsets of the runs of equal neighbours."""
    changes = np.ones(len(values) + 1, bool)
    changes[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(changes)


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """The row that each value belongs to."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def count_per_row(flags: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """How many of each row's values are flagged."""
    return np.diff(np.searchsorted(np.flatnonzero(flags), offsets))


def flatten_strings(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes and offsets of strings, of which none may be null."""
    strings = strings.cast(pa.large_binary())
    _, offsets, data = strings.buffers()
    offsets = np.frombuffer(offsets, np.int64)[strings.offset :][: len(strings) + 1]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def flatten_lists(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The numbers and offsets of lists, of which none may be null."""
    return lists.flatten().to_numpy(), lengths_to_offsets(
        lists.value_lengths().to_numpy()
    )


def as_strings(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Byte strings that are views of ``data``."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def as_lists(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Lists that are views of ``values``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def as_structs(**fields: np.ndarray | pa.Array) -> pa.Array:
    """Structs with these fields."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def mix64(numbers: np.ndarray) -> np.ndarray:
    """A one-to-one hash of 64-bit numbers: the final mix of SplitMix64."""
    mixed = numbers.astype(np.uint64)
    mixed ^= mixed >> np.uint64(30)
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> np.uint64(27)
    mixed *= np.uint64(0x94D049BB133111EB)
    mixed ^= mixed >> np.uint64(31)
    return mixed.view(np.int64)
