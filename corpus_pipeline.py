"""Corpus preprocessing pipeline: toxicity filtering, line and document deduplication, decontamination, tokenization.

Each stage takes the Spark session, the previous stage's output, and the directory of the corpus tables.
All stages except the last preserve their input columns, regardless of name. Null and empty texts are never
flagged as toxic or contaminated, are treated as duplicates of each other, and produce no tokens. Duplicate rows
are removed in the near-duplicate stage, rows with a null id can only be dropped by the toxicity filter, and
empty input produces empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length, sha2, size

from tradelake.llm import bpe
from tradelake.llm.decontamination import drop_contaminated
from tradelake.llm.lines import drop_duplicate_lines
from tradelake.llm.queries import (
    TOXICITY_THRESHOLD,
    read_table,
    fit_toxicity_model,
    vocabulary,
)
from tradelake.llm.simhash import drop_near_duplicates
from tradelake.llm.toxicity import drop_toxic
from tradelake.session import build_session, checkpoint


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the labels in ``sf_dir``."""
    return drop_toxic(docs, fit_toxicity_model(spark, sf_dir), TOXICITY_THRESHOLD)


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate lines across documents, keeping the first occurrence. Recompute ``n_chars`` if present."""
    deduped_df = drop_duplicate_lines(docs)
    if "n_chars" not in docs.columns:
        return deduped_df
    return deduped_df.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest id in each cluster of near duplicates."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the benchmark table in ``sf_dir``."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize documents with BPE.

    Returns ``doc_id``, ``token_ids``, ``n_tokens`` and ``decoded_sha256``, a hash of the decoded tokens for
    round-trip validation against the source text.
    """
    ranks = vocabulary()
    return bpe.encode(docs, ranks, decoded=bpe.build_decoder(spark, ranks)).select(
        "doc_id",
        "token_ids",
        size("token_ids").cast("long").alias("n_tokens"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


STAGES = [
    ("toxicity", remove_toxic),
    ("line_dedup", remove_repeated_lines),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("tokenization", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, checkpointing each stage's output to shared storage."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = checkpoint(stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "tables",
        help="folder with documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument("output", help="new folder for the token ids")
    arguments = parser.parse_args()
    run(build_session(), arguments.tables).write.parquet(arguments.output)
