"""Approximate nearest neighbour search under Euclidean distance, using multi-probe p-stable LSH.

Each hash table quantizes several Gaussian projections of a vector into slots (Datar et al., 2004). A query probes
its own bucket and the buckets across the nearest slot boundaries, which are the most likely to contain its
neighbours (Lv et al., 2007). Probes and indexed rows are cogrouped by bucket, then candidates from all tables are
merged and ranked by exact distance.

The hash family is tuned on a bounded sample of queries, with ground truth computed in one brute-force scan. The
cheapest family that reaches the target recall is selected. If the vectors have no cluster structure, queries have
to probe much of the index.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    ceil,
    coalesce,
    col,
    count_if,
    desc,
    exists,
    explode,
    explode_outer,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    xxhash64,
)

from tradelake.llm.batches import to_numpy, lists_to_matrix, matrix_to_lists
from tradelake.llm.samples import bounded_sample
from tradelake.llm.storage import materialize

_PAIRS_SCHEMA = "query_id long, vec_id long, score double"
_PROJECTION_COUNTS = (1, 2, 3, 4, 6, 8, 10, 12, 16, 20, 24, 32)
_SLOT_WIDTH_IN_RADII = 2.5
# Approximate cost of shuffling one probe, measured in distance computations within a matrix product.
_PROBE_COST = 500
_VECTOR_BATCH_SIZE = 256
_MAX_DIFFERENCES_PER_BATCH = 1 << 21


@dataclass(frozen=True)
class TuningConfig:
    """Target recall, hash family limits and sample sizes for LSH tuning."""

    recall: float = 0.98
    tables: int = 4
    max_probes: int = 96
    sample_queries: int = 128
    sample_rows: int = 1024
    seed: int = 0


@dataclass(frozen=True)
class HashFamily:
    """LSH parameters: projections scaled by slot width, offsets, and multipliers that combine slots into a bucket key.

    The last two axes of each array are (table, projection). ``recall`` is the recall measured during tuning.
    """

    directions: np.ndarray
    offsets: np.ndarray
    multipliers: np.ndarray
    probes: int
    recall: float = math.nan

    @classmethod
    def draw(
        cls,
        dimensions: int,
        tables: int,
        projections: int,
        width: float,
        probes: int,
        seed: int = 0,
    ):
        """Sample a random hash family that probes up to ``probes`` buckets per table."""
        rng = np.random.default_rng([seed, projections])
        shape = (tables, projections)
        directions = rng.standard_normal((dimensions, *shape)) / width
        multipliers = rng.integers(-(1 << 63), 1 << 63, shape) | 1
        return cls(
            directions, rng.random(shape), multipliers, min(probes, 3**projections)
        )

    def buckets(self, vectors: np.ndarray) -> np.ndarray:
        """Return the bucket key for each vector and table."""
        return self._locate(vectors)[0]

    def probe_sequence(self, vectors: np.ndarray) -> np.ndarray:
        """Return the buckets to probe per vector and table, by ascending total squared distance to crossed boundaries.

        The cost is additive, so pruning to the best candidates after each projection still gives the exact optimum.
        """
        base_keys, slot_fractions = self._locate(vectors)
        keys = base_keys[..., None]
        costs = np.zeros((*base_keys.shape, 1))
        for projection in range(slot_fractions.shape[-1]):
            fraction = slot_fractions[..., [projection]]
            step = self.multipliers[:, [projection]]
            keys = np.concatenate([keys, keys - step, keys + step], axis=-1)
            costs = np.concatenate(
                [costs, costs + fraction**2, costs + (1 - fraction) ** 2], axis=-1
            )
            top_indices = np.argsort(costs, axis=-1, kind="stable")[..., : self.probes]
            keys = np.take_along_axis(keys, top_indices, -1)
            costs = np.take_along_axis(costs, top_indices, -1)
        return keys

    def _locate(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        projected = np.clip(
            np.nan_to_num(np.tensordot(vectors, self.directions, 1) + self.offsets),
            -(2.0**60),
            2.0**60,
        )
        slots = np.floor(projected)
        # Shift the slots away from zero so that bucket keys do not collide across tables.
        return ((slots.astype(np.int64) + 1_000_003) * self.multipliers).sum(
            axis=-1
        ), projected - slots


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 10,
    config: TuningConfig = TuningConfig(),
    bucket_slice: int = 4096,
) -> DataFrame:
    """Return each query's approximate top ``k`` as ``query_id``, 1-based ``rank``, ``vec_id`` and ``score``.

    ``score`` is the exact distance. Both inputs need ``vec_id`` and ``embedding``, and a query never matches the row
    with its own id. Every row is indexed. Buckets with more than ``bucket_slice`` rows or probes are split into
    slices, and all (row slice, query slice) combinations are distributed across tasks.

    Ties resolve to the smaller id. Rows are skipped if the id is null, or if the vector is null, empty, all zeros,
    not of the most common length, or contains a null or non-finite value. Duplicate rows count once. Other columns
    are ignored, and the result is empty if either input is empty.
    """
    if k < 1:
        raise ValueError("k must be positive")
    dimensions = _infer_dimensions(vectors)
    valid_vectors = _filter_valid_embeddings(vectors, dimensions)
    valid_queries = _filter_valid_embeddings(queries, dimensions)
    family = tune_hash_family(valid_vectors, dimensions, k, config)
    results = materialize(
        _search_buckets(valid_vectors, valid_queries, family, k, bucket_slice)
    ).rows
    complete_queries = (
        results.groupBy(col("query_id").alias("vec_id"))
        .count()
        .filter(col("count") == k)
    )
    # Outlier queries may get fewer than k candidates, so fall back to brute-force search for them.
    incomplete_queries = materialize(
        valid_queries.join(complete_queries, "vec_id", "left_anti")
    )
    if not incomplete_queries.count:
        return results
    brute_force_family = HashFamily.draw(
        dimensions, tables=1, projections=1, width=math.inf, probes=1
    )
    return _select_top_k(
        results.drop("rank").union(
            _search_buckets(
                valid_vectors,
                incomplete_queries.rows,
                brute_force_family,
                k,
                bucket_slice,
            ).drop("rank")
        ),
        k,
    )


def tune_hash_family(
    vectors: DataFrame, dimensions: int, k: int, config: TuningConfig = TuningConfig()
) -> HashFamily:
    """Return the cheapest hash family that reaches the target recall on a sample of already validated ``vectors``."""
    sample = bounded_sample(vectors, "vec_id", config.sample_rows).toArrow()
    sample_vectors = lists_to_matrix(sample["embedding"], dimensions)
    query_ids = to_numpy(sample["vec_id"])[: config.sample_queries]
    queries = sample_vectors[: config.sample_queries]
    nearest = _select_top_k(
        vectors.mapInArrow(partial(_scan, query_ids, queries, k), _PAIRS_SCHEMA), k
    )
    ground_truth = (
        vectors.join(broadcast(nearest), "vec_id")
        .dropDuplicates(["query_id", "vec_id"])
        .toArrow()
    )
    best_family = replace(HashFamily.draw(dimensions, 1, 1, math.inf, 1), recall=1.0)
    best_cost = math.inf
    if not ground_truth.num_rows:
        return best_family
    query_indices = np.argmax(
        to_numpy(ground_truth["query_id"])[:, None] == query_ids, axis=1
    )
    neighbours = lists_to_matrix(ground_truth["embedding"], dimensions)
    row_count = vectors.count()
    radius = (
        np.quantile(to_numpy(ground_truth["score"]), config.recall, method="higher")
        or sample_vectors.std()
        or 1.0
    )
    for projections in _PROJECTION_COUNTS:
        width = _SLOT_WIDTH_IN_RADII * radius
        family = HashFamily.draw(
            dimensions,
            config.tables,
            projections,
            width,
            config.max_probes,
            config.seed,
        )
        probe_keys = family.probe_sequence(queries)
        hits = (probe_keys[query_indices] == family.buckets(neighbours)[..., None]).any(
            axis=1
        )
        recalls = np.logical_or.accumulate(hits, axis=1).mean(axis=0)
        if recalls[-1] < config.recall:
            break
        probes = int(np.argmax(recalls >= config.recall)) + 1
        sample_keys = np.sort(family.buckets(sample_vectors), axis=None)
        visited_keys = probe_keys[..., :probes]
        selectivity = (
            np.searchsorted(sample_keys, visited_keys, "right")
            - np.searchsorted(sample_keys, visited_keys)
        ).mean() / len(sample_vectors)
        if (cost := probes * (selectivity * row_count + _PROBE_COST)) < best_cost:
            best_family = replace(
                family, probes=probes, recall=float(recalls[probes - 1])
            )
            best_cost = cost
    return best_family


def _filter_valid_embeddings(df: DataFrame, dimensions: int | None = None) -> DataFrame:
    def is_finite(value: Column) -> Column:
        return coalesce(F.abs(value) < math.inf, lit(False))

    valid = df.select(col("vec_id").cast("long"), "embedding").dropna()
    valid = valid.filter(
        forall("embedding", is_finite) & exists("embedding", lambda value: value != 0)
    )
    return (
        valid if dimensions is None else valid.filter(size("embedding") == dimensions)
    )


def _infer_dimensions(vectors: DataFrame) -> int:
    length_counts = (
        _filter_valid_embeddings(vectors)
        .groupBy(size("embedding").alias("length"))
        .count()
    )
    most_common = length_counts.orderBy(desc("count"), "length").first()
    return most_common.length if most_common else 1


def _search_buckets(
    vectors: DataFrame,
    queries: DataFrame,
    family: HashFamily,
    k: int,
    bucket_slice: int,
) -> DataFrame:
    dimensions = len(family.directions)
    index = _with_buckets(vectors, family.buckets, dimensions)
    probes = _with_buckets(queries, family.probe_sequence, dimensions)
    entries = index.select("bucket", lit(True).alias("indexed")).union(
        probes.select("bucket", lit(False))
    )
    slice_counts = entries.groupBy("bucket").agg(
        ceil(count_if("indexed") / bucket_slice).alias("row_slices"),
        ceil(count_if(~col("indexed")) / bucket_slice).alias("query_slices"),
    )
    matched_buckets = materialize(
        slice_counts.filter((col("row_slices") > 0) & (col("query_slices") > 0))
    )

    def salt_and_group(df: DataFrame, side: str, other_side: str):
        salted = df.join(matched_buckets.join_side, "bucket").select(
            "vec_id",
            "embedding",
            "bucket",
            pmod(xxhash64("vec_id"), f"{side}_slices").alias(f"{side}_slice"),
            explode(sequence(lit(0), col(f"{other_side}_slices") - 1)).alias(
                f"{other_side}_slice"
            ),
        )
        # Assign new attribute IDs to avoid ambiguous columns when both sides derive from the same DataFrame.
        return salted.toDF(*salted.columns).groupBy(
            "bucket", "row_slice", "query_slice"
        )

    def rerank(query_group: pa.Table, candidates: pa.Table) -> pa.Table:
        return pa.Table.from_batches(
            _find_exact_neighbours(
                *_to_ids_and_matrix(query_group, dimensions),
                *_to_ids_and_matrix(candidates, dimensions),
                k,
            )
        )

    return _select_top_k(
        salt_and_group(probes, "query", "row")
        .cogroup(salt_and_group(index, "row", "query"))
        .applyInArrow(rerank, _PAIRS_SCHEMA),
        k,
    )


def _with_buckets(df: DataFrame, bucket_fn, dimensions: int) -> DataFrame:
    def compute_buckets(embeddings: pa.Array) -> pa.Array:
        starts = range(0, len(embeddings), _VECTOR_BATCH_SIZE)
        blocks = (
            lists_to_matrix(embeddings[start : start + _VECTOR_BATCH_SIZE], dimensions)
            for start in starts
        )
        return pa.concat_arrays(
            [
                matrix_to_lists(bucket_fn(block).reshape(len(block), -1))
                for block in blocks
            ]
        )

    hashed = df.withColumn(
        "buckets", arrow_udf(compute_buckets, "array<long>")("embedding")
    )
    return hashed.select(
        "vec_id", "embedding", explode_outer("buckets").alias("bucket")
    )


def _to_ids_and_matrix(
    batch: pa.Table | pa.RecordBatch, dimensions: int
) -> tuple[np.ndarray, np.ndarray]:
    ids, first_indices = np.unique(to_numpy(batch["vec_id"]), return_index=True)
    return ids, lists_to_matrix(batch["embedding"], dimensions)[first_indices]


def _scan(
    ids: np.ndarray, queries: np.ndarray, k: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield from _find_exact_neighbours(
            ids, queries, *_to_ids_and_matrix(batch, queries.shape[1]), k
        )


def _find_exact_neighbours(
    query_ids: np.ndarray,
    queries: np.ndarray,
    ids: np.ndarray,
    vectors: np.ndarray,
    k: int,
) -> Iterator[pa.RecordBatch]:
    """Yield the exact ``k`` nearest neighbours of each query among ``vectors``.

    A matrix product shortlists the candidates within rounding error of the top ``k``. Their distances are then
    recomputed directly from the vector differences.
    """
    squared_norms = (vectors**2).sum(axis=1)
    kth = min(k, len(ids) - 1)
    tolerance = 4 * (vectors.shape[1] + 2) * np.finfo(float).eps
    for start in range(0, len(queries), _VECTOR_BATCH_SIZE):
        block_ids, block = (
            values[start : start + _VECTOR_BATCH_SIZE]
            for values in (query_ids, queries)
        )
        scale = (block**2).sum(axis=1, keepdims=True) + squared_norms
        approx_sq_distances = scale - 2 * block @ vectors.T
        cutoffs = np.partition(approx_sq_distances + tolerance * scale, kth, axis=1)[
            :, [kth]
        ]
        query_indices, vector_indices = np.nonzero(
            ~(approx_sq_distances - tolerance * scale > cutoffs)
            & (block_ids[:, None] != ids)
        )
        chunks = np.array_split(
            np.arange(len(vector_indices)),
            len(vector_indices) * vectors.shape[1] // _MAX_DIFFERENCES_PER_BATCH + 1,
        )
        scores = np.concatenate(
            [
                np.linalg.norm(
                    block[query_indices[chunk]] - vectors[vector_indices[chunk]], axis=1
                )
                for chunk in chunks
            ]
        )
        order = np.lexsort((ids[vector_indices], scores, query_indices))
        top_k = order[
            np.arange(len(order)) - np.searchsorted(query_indices, query_indices) < k
        ]
        yield pa.record_batch(
            {
                "query_id": block_ids[query_indices[top_k]],
                "vec_id": ids[vector_indices[top_k]],
                "score": scores[top_k],
            }
        )


def _select_top_k(pairs: DataFrame, k: int) -> DataFrame:
    unique_pairs = pairs.groupBy("query_id", "vec_id").agg(
        F.min("score").alias("score")
    )
    rank = row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return unique_pairs.select(
        "query_id", rank.alias("rank"), "vec_id", "score"
    ).filter(col("rank") <= k)
