"""Deterministic holdout splitting and size-limited training samples, both based only on ids."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, crc32, lit, pmod, xxhash64

NUM_FOLDS = 5

_HASH_RANGE = 1 << 53


def held_out(id_column: str = "doc_id") -> Column:
    """Return whether a document is in the held-out fold (one in five), which must not be used for training."""
    return crc32(col(id_column).cast("string").cast("binary")) % NUM_FOLDS == 0


def draw(key: str) -> Column:
    """Hash the key to a pseudorandom number in [0, 1), so that a retried task samples the same rows."""
    return pmod(xxhash64(key), lit(_HASH_RANGE)) / _HASH_RANGE


def bounded_sample(df: DataFrame, key: str, limit: int) -> DataFrame:
    """Sample up to ``limit`` rows with the smallest ``draw`` values. Prefiltering keeps each task's sort small."""
    fraction = (2 * limit + 50) / max(df.count(), 1)
    return df.filter(draw(key) < fraction).orderBy(draw(key), *df.columns).limit(limit)


def labelled_texts(documents: DataFrame, labels: DataFrame, limit: int) -> DataFrame:
    """Return ``doc_id``, ``text`` and ``label`` for up to ``limit`` documents labelled 0 or 1 in ``labels``.

    Documents are deduplicated, and conflicting labels resolve to 1.
    """
    valid_labels = (
        labels.select("doc_id", col("label").cast("int"))
        .dropna()
        .filter(col("label").isin(0, 1))
    )
    sampled_labels = (
        bounded_sample(valid_labels, "doc_id", limit)
        .groupBy("doc_id")
        .agg(F.max("label").alias("label"))
    )
    return (
        documents.select("doc_id", "text")
        .join(broadcast(sampled_labels), "doc_id")
        .distinct()
    )
