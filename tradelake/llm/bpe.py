"""Byte-level byte-pair encoding (BPE) that encodes each distinct word in the corpus only once.

Texts are split into pre-tokens ("words") block by block. Each block is dictionary-encoded, storing its distinct
words and the dictionary index at each position. The words are exploded with their indices and shuffled, each
distinct word is encoded, and the token ids are joined back and reassembled in order. Deduplicating words within
each block limits skew: even the most frequent word contributes at most one row per block to the shuffle.
"""

import base64
import heapq
from collections import defaultdict
from collections.abc import Callable, Iterator, Mapping
from functools import partial
from itertools import count
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    xxhash64,
)

from tradelake.llm.batches import (
    to_list_array,
    to_numpy,
    sizes_to_offsets,
    slice_by_size,
    iter_text_slices,
)
from tradelake.llm.storage import materialize, workspace
from tradelake.operators.rows import union_by_name

# Pre-tokenization pattern used by the public 50,000-token byte-level vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
BLOCK_CHARS = 32 << 20
# Token ids are joined back in this many passes to reduce the peak disk usage of the largest shuffle.
JOIN_PASSES = 2

_TOKEN_BATCH_SIZE = 1 << 18


def read_ranks(path: str | Path) -> dict[bytes, int]:
    """Read a vocabulary from a rank file with one base64-encoded token and its rank per line."""
    entries = (
        line.rsplit(b" ", 1)
        for line in Path(path).read_bytes().splitlines()
        if line.strip()
    )
    return {base64.b64decode(token): int(rank) for token, rank in entries}


class TokenTransform(NamedTuple):
    """A function that maps each list of token ids to one value, and its Spark return type."""

    function: Callable[[pa.ListArray], pa.Array]
    returns: str


def encode(
    documents_df: DataFrame,
    ranks: Mapping[bytes, int],
    pattern: str = SPLIT_PATTERN,
    block_chars: int = BLOCK_CHARS,
    **derived: TokenTransform,
) -> DataFrame:
    """Encode each document (``doc_id``, ``text``) as ``doc_id`` and ``token_ids``, without special tokens.

    Each match of ``pattern``, which must have no capturing groups, is encoded independently. A task holds one block
    of about ``block_chars`` characters at a time. ``derived`` columns, such as one from ``build_decoder``, are
    computed in the same pass as the token ids, which avoids an extra Python process per task.

    Null and empty texts produce no tokens. Texts and words are never truncated. If pairs have equal rank, the
    leftmost merges first. Duplicate rows and rows with a null id are encoded like any other. Other columns are
    ignored, and empty input returns an empty result.
    """
    if any(bytes([byte]) not in ranks for byte in range(256)):
        raise ValueError(
            "a byte-level vocabulary needs a token for each of the 256 bytes"
        )
    if regex.compile(pattern).groups:
        raise ValueError("the split pattern must have no capturing groups")
    spark = documents_df.sparkSession
    id_type = documents_df.schema["doc_id"].dataType.simpleString()
    pretokenized_df = documents_df.select("doc_id", "text").mapInArrow(
        partial(_split_into_blocks, pattern, block_chars),
        f"doc_ids array<{id_type}>, lengths array<long>, positions binary, words array<string>",
    )
    blocks_df = materialize(
        pretokenized_df.withColumn("block", monotonically_increasing_id())
    ).rows
    words_df = blocks_df.select("block", posexplode("words").alias("number", "word"))
    with workspace(spark) as work_dir:
        word_ids_df = _with_token_ids(words_df, ranks, work_dir)
        block_tokens_df = materialize(
            word_ids_df.groupBy("block").applyInArrow(
                _collect_block_ids, "block long, sizes binary, ids binary"
            )
        ).rows
    encoded_blocks_df = blocks_df.drop("words").join(
        block_tokens_df.hint("merge"), "block", "left"
    )
    derived_schema = "".join(
        f", `{name}` {transform.returns}" for name, transform in derived.items()
    )
    return encoded_blocks_df.mapInArrow(
        partial(_reassemble_documents, derived),
        f"doc_id {id_type}, token_ids array<int>{derived_schema}",
    )


def build_decoder(spark: SparkSession, ranks: Mapping[bytes, int]) -> TokenTransform:
    """Build a transform that decodes token ids to bytes, in order, using a broadcast lookup table.

    An empty list decodes to empty bytes. The result is null if the list is null or contains a null or unknown id.
    """
    id_to_token = {rank: token for token, rank in ranks.items()}
    token_bytes = pa.array(
        [id_to_token.get(rank) for rank in range(max(id_to_token) + 1)], pa.binary()
    )
    return TokenTransform(
        partial(_decode_token_ids, spark.sparkContext.broadcast(token_bytes)), "binary"
    )


def decode(
    encoded_df: DataFrame, ranks: Mapping[bytes, int], output_col: str = "decoded"
) -> DataFrame:
    """Decode ``token_ids`` to bytes using ``build_decoder``, adding or replacing the column ``output_col``."""
    decode_ids = build_decoder(encoded_df.sparkSession, ranks).function

    def decode_batch(lists: pa.Array) -> pa.Array:
        slices = slice_by_size(
            to_numpy(lists.value_lengths().fill_null(0)), _TOKEN_BATCH_SIZE
        )
        return pa.concat_arrays([decode_ids(lists[row_slice]) for row_slice in slices])

    return encoded_df.withColumn(
        output_col, arrow_udf(decode_batch, "binary")("token_ids")
    )


def encode_word(word: bytes, ranks: Mapping[bytes, int]) -> list[int]:
    """Encode a word as token ids, starting from its bytes and repeatedly merging the lowest-ranked adjacent pair."""
    if word in ranks:
        return [ranks[word]]
    size, get_rank = len(word), ranks.get
    # The segment starting at i ends at ends[i], which is 0 once merged leftward. starts[j] is the reverse mapping.
    ends = list(range(1, size + 2))
    starts = list(range(-1, size))
    heap = [
        (rank, i, i + 2)
        for i in range(size - 1)
        if (rank := get_rank(word[i : i + 2])) is not None
    ]
    heapq.heapify(heap)
    while heap:
        _, start, end = heapq.heappop(heap)
        middle = ends[start]
        if not middle or ends[middle] != end:
            continue
        ends[start], ends[middle], starts[end] = end, 0, start
        if start and (rank := get_rank(word[starts[start] : end])) is not None:
            heapq.heappush(heap, (rank, starts[start], end))
        if end < size and (rank := get_rank(word[start : ends[end]])) is not None:
            heapq.heappush(heap, (rank, start, ends[end]))
    return [ranks[word[start:end]] for start, end in enumerate(ends[:size]) if end]


class _DocumentBlock:
    """A dictionary-encoded block of documents: its distinct words and the word index at each position."""

    def __init__(self):
        self.doc_ids: list[pa.Array] = []
        self.positions: list[np.ndarray] = []
        self.numbers: dict[str, int] = defaultdict(count().__next__)
        self.size = 0

    def add(
        self,
        doc_ids: pa.Array,
        texts: list[str],
        pretokenize: Callable[[str], list[str]],
    ) -> None:
        # Copy the ids, because a slice would keep the whole batch of texts in memory.
        self.doc_ids.append(doc_ids.take(np.arange(len(texts))))
        for text in texts:
            self.positions.append(
                np.fromiter(map(self.numbers.__getitem__, pretokenize(text)), np.int32)
            )
            self.size += len(text) + 64

    def as_row(self) -> pa.RecordBatch:
        """Serialize the block as one row, reindexing words by frequency and then by value for better compression."""
        words = pa.array(list(self.numbers), pa.string())
        lengths = list(map(len, self.positions))
        self.numbers.clear()
        positions = np.concatenate(self.positions)
        self.positions.clear()
        word_counts = np.zeros(len(words), np.int64)
        np.add.at(word_counts, positions, 1)
        lexical_order = to_numpy(pc.sort_indices(words))
        frequency_order = lexical_order[
            np.argsort(-word_counts[lexical_order], kind="stable")
        ]
        positions = np.argsort(frequency_order).astype(np.int32)[positions]
        return pa.record_batch(
            {
                "doc_ids": to_list_array(
                    pa.concat_arrays(self.doc_ids), [0, len(lengths)]
                ),
                "lengths": pa.array([lengths]),
                "positions": [_compress_ints(positions)],
                "words": to_list_array(words.take(frequency_order), [0, len(words)]),
            }
        )


def _split_into_blocks(
    pattern: str, block_chars: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    block = _DocumentBlock()
    pretokenize = regex.compile(pattern).findall
    for batch in batches:
        for row_slice, texts in iter_text_slices(batch["text"]):
            block.add(batch["doc_id"][row_slice], texts, pretokenize)
            if block.size >= block_chars:
                yield block.as_row()
                block = _DocumentBlock()
    if block.size:
        yield block.as_row()


def _with_token_ids(
    words: DataFrame, ranks: Mapping[bytes, int], work_dir: str
) -> DataFrame:
    """Replace the ``word`` column with its token ``ids``, encoding each distinct word once."""
    spark = words.sparkSession
    encode_batches = partial(_encode_words, spark.sparkContext.broadcast(dict(ranks)))
    with workspace(spark) as lookup_dir:
        lookup = materialize(
            words.select("word")
            .distinct()
            .mapInArrow(encode_batches, "word string, ids binary"),
            lookup_dir,
        )
        bucket_filters = (
            pmod(xxhash64("word"), lit(JOIN_PASSES)) == bucket
            for bucket in range(JOIN_PASSES)
        )
        joined_dfs = (
            words.filter(in_bucket)
            .join(lookup.join_side.filter(in_bucket), "word")
            .drop("word")
            for in_bucket in bucket_filters
        )
        return union_by_name(
            materialize(joined_df, work_dir).rows for joined_df in joined_dfs
        )


def _encode_words(
    ranks: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        encoded = [
            encode_word(word, ranks.value)
            for word in to_numpy(batch["word"].cast(pa.large_binary()))
        ]
        ids = pa.array(encoded, pa.list_(pa.int32()))
        buffers = [
            None,
            pa.py_buffer(4 * to_numpy(ids.offsets)),
            ids.values.buffers()[1],
        ]
        yield pa.record_batch(
            {
                "word": batch["word"],
                "ids": pa.Array.from_buffers(pa.binary(), len(ids), buffers),
            }
        )


def _collect_block_ids(words: pa.Table) -> pa.Table:
    """Collect the token ids of a block's words into one row, ordered by word index."""
    encoded_words = words.sort_by("number")["ids"]
    ids = np.frombuffer(b"".join(to_numpy(encoded_words)), np.int32)
    sizes = to_numpy(pc.binary_length(encoded_words)) // 4
    return pa.table(
        {
            "block": words["block"][:1],
            "sizes": [_compress_ints(sizes)],
            "ids": [_compress_ints(ids)],
        }
    )


def _reassemble_documents(
    derived: Mapping[str, TokenTransform], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in batch.to_struct_array():
            positions, sizes, ids = (
                _decompress_ints(block[name].as_py())
                for name in ("positions", "sizes", "ids")
            )
            ids_by_word = to_list_array(ids, sizes_to_offsets(sizes))
            lengths = to_numpy(block["lengths"].values)
            starts = sizes_to_offsets(lengths)
            for row_slice in slice_by_size(lengths, _TOKEN_BATCH_SIZE):
                word_indices = positions[
                    starts[row_slice.start] : starts[row_slice.stop]
                ]
                offsets = sizes_to_offsets(sizes[word_indices])[
                    sizes_to_offsets(lengths[row_slice])
                ]
                token_ids = to_list_array(
                    ids_by_word.take(word_indices).flatten(), offsets
                )
                derived_cols = {
                    name: transform.function(token_ids)
                    for name, transform in derived.items()
                }
                yield pa.record_batch(
                    {
                        "doc_id": block["doc_ids"].values[row_slice],
                        "token_ids": token_ids,
                        **derived_cols,
                    }
                )


def _decode_token_ids(table: Broadcast, lists: pa.ListArray) -> pa.Array:
    ids = lists.flatten()
    valid_ids = pc.if_else(
        pc.and_(pc.greater_equal(ids, 0), pc.less(ids, len(table.value))), ids, None
    )
    token_bytes = to_list_array(
        table.value.take(valid_ids),
        sizes_to_offsets(to_numpy(lists.value_lengths().fill_null(0))),
    )
    return pc.if_else(lists.is_valid(), pc.binary_join(token_bytes, b""), None)


def _compress_ints(values: np.ndarray) -> bytes:
    """Compress integers with zstd, splitting them into byte planes first because the high bytes are mostly zero."""
    planes = np.ascontiguousarray(
        values.astype("<i4", copy=False).view(np.uint8).reshape(-1, 4).T
    )
    return len(values).to_bytes(8, "little") + pa.compress(
        planes.ravel(), "zstd", asbytes=True
    )


def _decompress_ints(compressed: bytes | None) -> np.ndarray:
    size = int.from_bytes((compressed or b"")[:8], "little")
    if not size:
        return np.empty(0, np.int32)
    planes = np.frombuffer(
        pa.decompress(compressed[8:], 4 * size, "zstd"), np.uint8
    ).reshape(4, size)
    return np.ascontiguousarray(planes.T).view("<i4").ravel()
