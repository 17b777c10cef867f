"""Near-duplicate detection with SimHash, using a grid index over the popcounts of fingerprint segments.

A fingerprint is split into 32 two-bit segments, and each segment's popcount is one coordinate of a point. Flipping
a bit changes one coordinate by one, so the Manhattan distance between two points is a lower bound on the Hamming
distance between their fingerprints. Points within distance d differ in at most d coordinates. Each grid has unit
cells on half of the axes and ignores the rest, and the grids are chosen so that any d axes are all ignored by at
least one grid. Every near-duplicate pair therefore shares a cell in some grid, where candidates are filtered by
the lower bound and then by exact Hamming distance.
"""

from collections.abc import Iterator
from functools import partial
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    shiftleft,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)
from xxhash import xxh64_intdigest

from tradelake.llm.batches import (
    to_numpy,
    sizes_to_offsets,
    apply_text_udf,
    offsets_to_parent_indices,
)
from tradelake.llm.storage import materialize, workspace
from tradelake.llm.unionfind import UnionFind
from tradelake.operators.rows import deduplicate_by_key

HASH_SEED = 42
SEGMENTS = 32
MAX_DISTANCE = 6

_LOW_BITS_MASK = 0x5555555555555555
_SHINGLE_BATCH_SIZE = 65_535


def fingerprint(text: Column | str, shingle_words: int = 3) -> Column:
    """Compute a text's 64-bit SimHash. A bit is set if it is set in the XXH64 of more than half of the shingles.

    Words are split on ASCII whitespace, and only ASCII letters are lowercased. A text shorter than a shingle is
    treated as one shingle. Null texts and texts without words have fingerprint zero.
    """
    if shingle_words < 1:
        raise ValueError("shingle_words must be positive")
    return apply_text_udf(partial(_compute_fingerprints, shingle_words), "long", text)


def near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    cell_slice: int = 1024,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for each row of ``documents`` (``doc_id``, ``text``).

    Documents are connected if their fingerprints differ in at most ``max_distance`` bits, and each connected
    component is identified by its smallest ``doc_id``. The search has no false negatives. Fingerprints are
    deduplicated first, and cells with more than ``cell_slice`` points are split into slices whose pairs are
    distributed across tasks.

    Null and empty texts share fingerprint zero, so they are grouped together. Long texts are not truncated.
    Duplicate rows each get the same result. Rows with a null id add no edges and have a null component. Other
    columns are ignored, and empty input produces an empty result.
    """
    if not 0 <= max_distance <= MAX_DISTANCE:
        raise ValueError(f"max_distance must be from 0 to {MAX_DISTANCE}")
    hashed = materialize(
        documents.select(
            "doc_id", fingerprint("text", shingle_words).alias("fingerprint")
        )
    ).rows
    with workspace(documents.sparkSession) as temp_dir:
        nodes = (
            hashed.dropna()
            .groupBy("fingerprint")
            .agg(F.min("doc_id").alias("node"), count("*").alias("rows"))
        )
        points = materialize(nodes, temp_dir).rows
        union_find = UnionFind(temp_dir)
        union_find.union(
            _near_duplicate_edges(points, max_distance, cell_slice, temp_dir)
        )
        duplicates = union_find.find(points, "node", "root").filter(
            (col("rows") > 1) | (col("root") != col("node"))
        )
        roots = materialize(duplicates.select("fingerprint", "root"))
    component_id = when(col("doc_id").isNotNull(), coalesce("root", "doc_id"))
    joined = hashed.join(roots.join_side, "fingerprint", "left")
    return joined.select("doc_id", "fingerprint", component_id.alias("component_id"))


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep one row per near-duplicate group, preserving all columns. Rows with a null id are always kept."""
    groups = near_duplicate_groups(documents, shingle_words, max_distance).dropna()
    id_counts = groups.groupBy(
        "doc_id", (col("doc_id") == col("component_id")).alias("first")
    ).count()
    duplicate_ids = materialize(id_counts.filter(~col("first") | (col("count") > 1)))
    deduplicated = documents.join(
        duplicate_ids.join_side.select("doc_id"), "doc_id", "left_anti"
    )
    repeated_root_ids = duplicate_ids.join_side.filter("first").select("doc_id")
    if not repeated_root_ids.isEmpty():
        root_rows = documents.join(repeated_root_ids, "doc_id", "left_semi").select(
            "doc_id", struct("*").alias("row")
        )
        deduplicated = deduplicated.union(
            deduplicate_by_key(root_rows, ["doc_id"]).select("row.*")
        )
    return deduplicated.select(*(f"`{name}`" for name in documents.columns))


def grid_masks(max_distance: int) -> list[int]:
    """Return one bitmask per grid, selecting the segments used as its axes.

    Segment indices are treated as points in a binary space with ``max_distance`` dimensions. That many points always
    lie on a common hyperplane, so one grid per hyperplane complement is enough: 14 grids for distance 3.
    """
    hyperplanes = [
        (normal, parity) for normal in range(1, 1 << max_distance) for parity in (0, 1)
    ] or [(0, 0)]
    return [
        sum(
            0b11 << 2 * segment
            for segment in range(SEGMENTS)
            if (segment & normal).bit_count() % 2 == parity
        )
        for normal, parity in hyperplanes
    ]


def segment_counts(bits: Column) -> Column:
    """Encode each segment's popcount in unary (00, 01 or 11), so Manhattan distance becomes Hamming distance."""
    low = bits.bitwiseAND(_LOW_BITS_MASK)
    high = shiftrightunsigned(bits, 1).bitwiseAND(_LOW_BITS_MASK)
    return low.bitwiseOR(high).bitwiseOR(shiftleft(low.bitwiseAND(high), 1))


def _compute_fingerprints(shingle_words: int, texts: list[str]) -> pa.Array:
    fingerprint_bits = np.empty((len(texts), 64), bool)
    for row, text in enumerate(texts):
        words = text.encode().lower().split()
        shingles = map(
            b" ".join,
            zip(*(words[offset:] for offset in range(min(shingle_words, len(words))))),
        )
        hashes = map(xxh64_intdigest, shingles, repeat(HASH_SEED))
        votes = np.zeros(64, np.int64)
        while len(batch := np.fromiter(islice(hashes, _SHINGLE_BATCH_SIZE), "<u8")):
            bit_counts = (
                np.unpackbits(batch.view(np.uint8), bitorder="little")
                .reshape(-1, 64)
                .sum(axis=0, dtype=np.uint16)
            )
            votes += 2 * bit_counts.astype(np.int64) - len(batch)
        fingerprint_bits[row] = votes > 0
    return pa.array(np.packbits(fingerprint_bits, bitorder="little").view("<i8"))


def _near_duplicate_edges(
    points: DataFrame, max_distance: int, cell_slice: int, temp_dir: str
) -> DataFrame:
    """Return enough edges to connect all fingerprints within ``max_distance`` of each other."""
    masks = np.array(grid_masks(max_distance), np.uint64).view(np.int64).tolist()
    cells = array(
        *(
            xxhash64(lit(grid), col("counts").bitwiseAND(mask))
            for grid, mask in enumerate(masks)
        )
    )
    coordinates = points.select(
        "node", "fingerprint", segment_counts(col("fingerprint")).alias("counts")
    )
    cell_members = coordinates.withColumn("cell", explode(cells))
    candidate_cells = cell_members.groupBy("cell").count().filter(col("count") > 1)
    slice_counts = materialize(
        candidate_cells.select("cell", ceil(col("count") / cell_slice).alias("slices")),
        temp_dir,
    )
    slice_id = pmod(xxhash64("fingerprint"), "slices")
    tiles = (
        cell_members.join(slice_counts.join_side, "cell")
        .withColumn("other", explode(sequence(lit(0), col("slices") - 1)))
        .groupBy("cell", least(slice_id, "other"), greatest(slice_id, "other"))
        .agg(collect_list(struct("node", "fingerprint", "counts")).alias("members"))
    )
    edge_schema = points.select(
        col("node").alias("left"), col("node").alias("right")
    ).schema
    return tiles.select("members").mapInArrow(
        partial(_range_join, max_distance), edge_schema
    )


def _range_join(
    max_distance: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield a spanning forest of each tile's matching pairs, vectorized across tiles one index gap at a time."""
    for batch in batches:
        nodes, fingerprints, counts = batch["members"].flatten().flatten()
        fingerprints = to_numpy(fingerprints).view(np.uint64)
        counts = to_numpy(counts).view(np.uint64)
        offsets = sizes_to_offsets(to_numpy(batch["members"].value_lengths()))
        tile_ids = offsets_to_parent_indices(offsets)
        components = np.arange(len(fingerprints))
        left = np.arange(len(fingerprints))
        gap = 1
        edges = []
        while len(left := left[left + gap < offsets[tile_ids[left] + 1]]):
            candidates = left[
                np.bitwise_count(counts[left] ^ counts[left + gap]) <= max_distance
            ]
            matches = candidates[
                np.bitwise_count(
                    fingerprints[candidates] ^ fingerprints[candidates + gap]
                )
                <= max_distance
            ]
            for i in matches[components[matches] != components[matches + gap]].tolist():
                if components[i] != components[i + gap]:
                    tile_components = components[
                        offsets[tile_ids[i]] : offsets[tile_ids[i] + 1]
                    ]
                    tile_components[tile_components == components[i + gap]] = (
                        components[i]
                    )
                    edges.append((i, i + gap))
            gap += 1
        endpoints = np.array(edges, np.int64).reshape(-1, 2)
        yield pa.record_batch(
            {"left": nodes.take(endpoints[:, 0]), "right": nodes.take(endpoints[:, 1])}
        )
