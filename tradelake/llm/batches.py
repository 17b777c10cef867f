"""Utilities for vectorized text processing in Spark tasks, in slices of a few megabytes regardless of batch size."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from xxhash import xxh64_intdigest

SLICE_BYTES = 2 << 20

SPACE, LETTER, DIGIT, IDEOGRAPH, SYMBOL = range(5)
# Kana and Han are written without spaces, so each character counts as a word.
_IDEOGRAPHS = slice(0x3040, 0xA000)
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class Tokens:
    """Dictionary-encoded tokens for a batch of texts. ``codes`` index ``vocabulary``; ``offsets`` delimit the texts."""

    vocabulary: pa.StringArray
    codes: np.ndarray
    offsets: np.ndarray

    def owners(self) -> np.ndarray:
        """Return the index of the text that each token belongs to."""
        return offsets_to_parent_indices(self.offsets)


def tokenize(
    texts: list[str],
    symbols: bool = True,
    joiners: str = "",
    split_digits: bool = False,
) -> Tokens:
    """Split texts into alphanumeric tokens. With ``symbols``, each remaining non-space character is also a token.

    A single character from ``joiners`` inside a token does not split it. With ``split_digits``, digits form
    separate tokens and ``joiners`` apply only between digits.
    """
    joined = "".join(f"{text}\n" for text in texts)
    code_points = to_code_points(joined)
    char_types = classify_code_points(code_points)
    if not split_digits:
        char_types[char_types == DIGIT] = LETTER
    if joiners:
        run_type = DIGIT if split_digits else LETTER
        candidates = (
            np.flatnonzero(
                (char_types[1:-1] == SYMBOL)
                & (char_types[:-2] == run_type)
                & (char_types[2:] == run_type)
            )
            + 1
        )
        char_types[
            candidates[np.isin(code_points[candidates], to_code_points(joiners))]
        ] = run_type
    is_start = char_types >= IDEOGRAPH
    is_start[1:] |= char_types[1:] != char_types[:-1]
    is_start[:1] = True
    starts = np.flatnonzero(is_start)
    is_token = (char_types[starts] != SPACE) & (
        (char_types[starts] != SYMBOL) | symbols
    )
    encoded = _split_at_offsets(joined, starts).filter(is_token).dictionary_encode()
    text_starts = sizes_to_offsets([len(text) + 1 for text in texts])
    return Tokens(
        encoded.dictionary,
        to_numpy(encoded.indices),
        np.searchsorted(starts[is_token], text_starts),
    )


def to_code_points(text: str) -> np.ndarray:
    """Convert a string to an array of Unicode code points."""
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


def classify_code_points(code_points: np.ndarray) -> np.ndarray:
    """Classify each code point as ``SPACE``, ``LETTER``, ``DIGIT``, ``IDEOGRAPH`` or ``SYMBOL``."""
    alphabet = np.arange(code_points.max(initial=0) + 1, dtype=np.uint32).view("U1")
    conditions = [
        np.strings.isspace(alphabet),
        np.strings.isalpha(alphabet),
        np.strings.isdigit(alphabet),
    ]
    lookup = np.select(conditions, [SPACE, LETTER, DIGIT], SYMBOL).astype(np.uint8)
    lookup[_IDEOGRAPHS] = IDEOGRAPH
    return lookup.take(code_points)


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string that is stable across processes."""
    return np.fromiter(
        map(xxh64_intdigest, to_numpy(strings.cast(pa.binary()))),
        np.uint64,
        len(strings),
    )


def hash_windows(values: np.ndarray, width: int) -> np.ndarray:
    """Return a 64-bit hash of each sliding window of ``width`` values. The high bits are the best mixed."""
    num_windows = max(len(values) - width + 1, 0)
    hashes = np.full(num_windows, width, np.uint64)
    for offset in range(width):
        hashes ^= values[offset : offset + num_windows]
        hashes *= _HASH_MULTIPLIER
    return hashes


def apply_text_udf(
    func: Callable[[list[str]], pa.Array], return_type: str, text_col: Column | str
) -> Column:
    """Apply ``func`` to a text column as an Arrow UDF. Nulls are passed as empty strings."""

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.concat_arrays(
                [func(texts) for _, texts in iter_text_slices(batch)]
            )

    # Mark the UDF nondeterministic so Spark does not re-evaluate it in a filter on its result.
    return arrow_udf(process_batches, return_type).asNondeterministic()(text_col)


def iter_text_slices(texts: pa.Array) -> Iterator[tuple[slice, list[str]]]:
    """Yield consecutive row slices with their full texts. Nulls become empty and invalid UTF-8 becomes U+FFFD."""
    raw = texts.cast(pa.large_binary())
    for row_slice in slice_by_size(
        to_numpy(pc.binary_length(raw).fill_null(0)) + 512, SLICE_BYTES
    ):
        yield row_slice, [
            (text or b"").decode(errors="replace")
            for text in raw[row_slice].to_pylist()
        ]


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Return consecutive slices, each with a total size below ``limit`` when its last item is excluded."""
    starts = np.unique(sizes_to_offsets(sizes)[:-1] // limit, return_index=True)[1]
    return (
        slice(start, stop) for start, stop in pairwise([*starts.tolist(), len(sizes)])
    )


def sizes_to_offsets(sizes) -> np.ndarray:
    """Convert item sizes to start offsets, followed by the end offset of the last item."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def offsets_to_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Convert list offsets to the parent list index of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def to_numpy(values: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert an Arrow array to NumPy, copying only if its type requires it."""
    return values.to_numpy(zero_copy_only=False)


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flattened values and offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def matrix_to_lists(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow list array with one list per row."""
    return to_list_array(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])


def lists_to_matrix(lists: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Convert an Arrow array of equal-length lists to a float64 matrix."""
    return (
        to_numpy(pc.list_flatten(lists)).astype(np.float64).reshape(len(lists), width)
    )


def _split_at_offsets(text: str, starts: np.ndarray) -> pa.StringArray:
    """Split text at the given character offsets without allocating a Python object per substring."""
    data = np.frombuffer(text.encode(), np.uint8)
    lead_byte_offsets = np.flatnonzero((data & 0xC0) != 0x80)
    offsets = np.append(lead_byte_offsets[starts], len(data)).astype(np.int32)
    return pa.StringArray.from_buffers(
        len(starts), pa.py_buffer(offsets), pa.py_buffer(data)
    )
