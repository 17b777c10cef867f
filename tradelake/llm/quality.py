"""Text quality scoring with weighted k-nearest neighbours (k-NN) in a latent semantic analysis (LSA) space.

Each text is a vector of hashed term frequencies in three feature groups of equal norm: tokens, word shape bigrams,
and distances between repeated bigrams. The top singular vectors of the labelled examples span the latent space.
The example embeddings are broadcast, and each task multiplies batches of its own embeddings with all of them, so
the neighbour search is exact and scoring needs no shuffle.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tradelake.llm.batches import (
    to_numpy,
    hash_strings,
    hash_windows,
    lists_to_matrix,
    matrix_to_lists,
    apply_text_udf,
    iter_text_slices,
    tokenize,
)
from tradelake.llm.samples import labelled_texts
from tradelake.llm.storage import materialize, workspace

TOKEN_BITS, SHAPE_BITS, GAP_CLASSES = 9, 8, 16
NUM_FEATURES = (1 << TOKEN_BITS) + (1 << SHAPE_BITS) + GAP_CLASSES

_MAX_PRODUCTS_PER_BATCH = 1 << 20
_TIE_TOLERANCE = 1e-9


@dataclass(frozen=True)
class QualityModel:
    """The LSA ``projection`` matrix, with the normalized ``vectors`` and ``labels`` of the training examples."""

    projection: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray


def fit_quality(
    documents: DataFrame,
    labels: DataFrame,
    dimensions: int = 48,
    max_examples: int = 10_000,
) -> QualityModel:
    """Fit a model on up to ``max_examples`` documents labelled 0 or 1 in ``labels`` (``doc_id``, ``label``).

    This also limits the broadcast to ``max_examples`` vectors of ``dimensions`` doubles. Null labels and texts
    without tokens are skipped.
    """
    with workspace(documents.sparkSession) as temp_dir:
        examples = materialize(
            labelled_texts(documents, labels, max_examples), temp_dir
        ).rows
        projection = _top_singular_vectors(examples, dimensions)
        vector = apply_text_udf(
            lambda texts: matrix_to_lists(_embed(texts, projection)),
            "array<double>",
            "text",
        )
        embeddings = (
            examples.select("doc_id", "label", vector.alias("vector"))
            .toArrow()
            .sort_by("doc_id")
        )
    vectors = lists_to_matrix(embeddings["vector"], projection.shape[1])
    is_nonzero = vectors.any(axis=1)
    return QualityModel(
        projection,
        vectors[is_nonzero],
        to_numpy(embeddings["label"])[is_nonzero].astype(float),
    )


def score_quality(
    documents: DataFrame,
    model: QualityModel,
    neighbours: int = 15,
    sharpness: float = 8.0,
) -> DataFrame:
    """Return ``doc_id``, a ``score`` in [0, 1] and the ``similarity`` to the nearest example for each input row.

    The score is the mean label of the nearest examples, weighted by cosine similarity to the power ``sharpness``.
    All examples tied with the k-th neighbour are included.

    Texts without tokens, including null and empty ones, score 0. Texts similar to no example score 0.5. Long texts
    are not truncated. Duplicate rows and rows with a null id are scored normally. Other columns are ignored, and
    empty input produces an empty result.
    """
    if neighbours < 1:
        raise ValueError("neighbours must be positive")
    model_bc = documents.sparkSession.sparkContext.broadcast(
        (model.projection, model.vectors, model.labels)
    )
    vote = apply_text_udf(
        partial(_knn_scores, model_bc, neighbours, sharpness),
        "score double, similarity double",
        "text",
    )
    return documents.select("doc_id", vote.alias("vote")).select("doc_id", "vote.*")


def _extract_features(texts: list[str]) -> np.ndarray:
    """Return square roots of relative frequencies, which dampen common terms and give each feature group unit norm."""
    tokens = tokenize(texts)
    doc_indices = tokens.owners()
    hashes = hash_strings(pc.utf8_lower(tokens.vocabulary))
    bigram_starts = np.flatnonzero(doc_indices[1:] == doc_indices[:-1])
    shape_bigrams = hash_windows(
        _compute_word_shapes(tokens.vocabulary, hashes)[tokens.codes], 2
    )[bigram_starts]
    token_bigrams = (
        tokens.codes[bigram_starts].astype(np.int64) * len(hashes)
        + tokens.codes[bigram_starts + 1]
    )

    def sqrt_frequencies(
        rows: np.ndarray, buckets: np.ndarray, width: int
    ) -> np.ndarray:
        counts = np.bincount(
            rows * width + buckets.astype(np.int64), minlength=len(texts) * width
        ).reshape(-1, width)
        return np.sqrt(counts / np.maximum(counts.sum(axis=1, keepdims=True), 1))

    return np.hstack(
        [
            sqrt_frequencies(
                doc_indices,
                (hashes >> np.uint64(64 - TOKEN_BITS))[tokens.codes],
                1 << TOKEN_BITS,
            ),
            sqrt_frequencies(
                doc_indices[bigram_starts],
                shape_bigrams >> np.uint64(64 - SHAPE_BITS),
                1 << SHAPE_BITS,
            ),
            sqrt_frequencies(
                doc_indices[bigram_starts],
                _repeat_distance_buckets(token_bigrams, doc_indices[bigram_starts]),
                GAP_CLASSES,
            ),
        ]
    )


def _compute_word_shapes(vocabulary: pa.Array, hashes: np.ndarray) -> np.ndarray:
    """Encode each word's shape from its case and length bucket. Symbols use their own hash."""
    predicates = (
        pc.utf8_is_digit,
        pc.utf8_is_title,
        pc.utf8_is_upper,
        pc.utf8_is_alpha,
        pc.utf8_is_alnum,
    )
    case_codes = np.select(
        [to_numpy(predicate(vocabulary)) for predicate in predicates],
        range(1, len(predicates) + 1),
        0,
    )
    length_buckets = np.digitize(to_numpy(pc.utf8_length(vocabulary)), (3, 5, 9, 20))
    return np.where(
        case_codes > 0, (8 * case_codes + length_buckets).astype(np.uint64), hashes
    )


def _repeat_distance_buckets(values: np.ndarray, doc_indices: np.ndarray) -> np.ndarray:
    """Bucket each value by the bit length of the distance to its previous occurrence in the text, or 0 if none."""
    order = np.argsort(values, kind="stable")
    current, previous = order[1:], order[:-1]
    is_repeat = (values[current] == values[previous]) & (
        doc_indices[current] == doc_indices[previous]
    )
    buckets = np.zeros(len(values), np.int64)
    buckets[current[is_repeat]] = np.minimum(
        np.frexp(current[is_repeat] - previous[is_repeat])[1], GAP_CLASSES - 1
    )
    return buckets


def _top_singular_vectors(examples: DataFrame, dimensions: int) -> np.ndarray:
    """Compute the top right singular vectors of the feature matrix from the sum of per-partition Gram matrices."""
    partial_grams = examples.select("text").mapInArrow(
        _partial_gram_matrix, "row long, products array<double>"
    )
    gram_rows = (
        partial_grams.groupBy(col("row") % 16)
        .applyInArrow(_sum_gram_rows, partial_grams.schema)
        .toArrow()
    )
    gram = np.zeros((NUM_FEATURES, NUM_FEATURES))
    gram[to_numpy(gram_rows["row"])] = lists_to_matrix(
        gram_rows["products"], NUM_FEATURES
    )
    eigenvalues, eigenvectors = np.linalg.eigh(gram)
    return (eigenvectors * (eigenvalues > 1e-9))[:, ::-1][:, :dimensions].copy()


def _partial_gram_matrix(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    gram = np.zeros((NUM_FEATURES, NUM_FEATURES))
    for batch in batches:
        for _, texts in iter_text_slices(batch["text"]):
            features = _extract_features(texts)
            gram += features.T @ features
    yield pa.record_batch(
        {"row": np.arange(NUM_FEATURES), "products": matrix_to_lists(gram)}
    )


def _sum_gram_rows(parts: pa.Table) -> pa.Table:
    row_ids, inverse = np.unique(to_numpy(parts["row"]), return_inverse=True)
    sums = np.zeros((len(row_ids), NUM_FEATURES))
    np.add.at(sums, inverse, lists_to_matrix(parts["products"], NUM_FEATURES))
    return pa.table({"row": row_ids, "products": matrix_to_lists(sums)})


def _embed(texts: list[str], projection: np.ndarray) -> np.ndarray:
    vectors = _extract_features(texts) @ projection
    norms = np.linalg.norm(vectors, axis=1, keepdims=True)
    return np.divide(
        vectors, norms, out=np.zeros_like(vectors), where=norms > _TIE_TOLERANCE
    )


def _knn_scores(
    model: Broadcast, neighbours: int, sharpness: float, texts: list[str]
) -> pa.Array:
    projection, examples, labels = model.value
    vectors = _embed(texts, projection)
    scores = np.where([bool(text.strip()) for text in texts], 0.5, 0.0)
    max_similarities = np.zeros(len(texts))
    valid_indices = np.flatnonzero(vectors.any(axis=1)) if len(examples) else []
    batch_size = max(_MAX_PRODUCTS_PER_BATCH // max(len(examples), 1), 1)
    kth = -min(neighbours, len(examples))
    for start in range(0, len(valid_indices), batch_size):
        batch = valid_indices[start : start + batch_size]
        similarities = vectors[batch] @ examples.T
        cutoffs = np.partition(similarities, kth, axis=1)[:, [kth]]
        rows, cols = np.divmod(
            np.flatnonzero(similarities >= cutoffs - _TIE_TOLERANCE), len(examples)
        )
        weights = np.maximum(similarities[rows, cols], 0) ** sharpness
        positive_weight, total_weight = (
            np.bincount(rows, votes, len(batch))
            for votes in (weights * labels[cols], weights)
        )
        scores[batch] = np.divide(
            positive_weight, total_weight, out=scores[batch], where=total_weight > 0
        )
        max_similarities[batch] = similarities.max(axis=1)
    return pa.record_batch(
        {"score": scores.round(9), "similarity": max_similarities.round(9)}
    ).to_struct_array()
