"""Report queries that run each operator with its production settings on a folder of corpus tables.

The folder holds ``documents``, ``labels``, ``benchmark``, ``pages``, ``embeddings`` and ``conversations`` as Parquet.
Models are trained only on documents outside the held-out fold.
"""

import hashlib
import os

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col, lower, lpad, sha2, size

from tradelake.llm import bpe, web
from tradelake.llm.batches import to_numpy
from tradelake.llm.decontamination import contamination_report
from tradelake.llm.language import fit_languages, identify_languages
from tradelake.llm.lines import drop_duplicate_lines
from tradelake.llm.neighbours import nearest_neighbours
from tradelake.llm.quality import QualityModel, fit_quality, score_quality
from tradelake.llm.samples import held_out
from tradelake.llm.simhash import near_duplicate_groups
from tradelake.llm.toxicity import ToxicityModel, fit_toxicity, score_toxicity
from tradelake.llm.urls import ALLOW, BLOCK, Rule, fit_reputation, classify_urls

QUALITY_THRESHOLD = 0.3
TOXICITY_THRESHOLD = 0.5
QUERY_EVERY = 100
VOCABULARY_FILE = "byte_bpe_multi_50k.tiktoken"
URL_RULES = (
    Rule(ALLOW, "org", "/"),
    Rule(BLOCK, "example.org", "/es/"),
    Rule(BLOCK, "example.org", "/en/1"),
    Rule(ALLOW, "com", "/fr/"),
    Rule(BLOCK, "com", "/de/"),
)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the named Parquet table from the corpus folder."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def fit_quality_model(spark: SparkSession, folder: str) -> QualityModel:
    """Fit the quality model on the ``quality`` labels."""
    return fit_quality(
        read_table(spark, folder, "documents"),
        _training_labels(spark, folder, "quality"),
    )


def fit_toxicity_model(spark: SparkSession, folder: str) -> ToxicityModel:
    """Fit the toxicity model on the ``toxic`` labels."""
    return fit_toxicity(
        read_table(spark, folder, "documents"), _training_labels(spark, folder, "toxic")
    )


def vocabulary(tokenizer_dir: str | None = None) -> dict[bytes, int]:
    """Load the multilingual BPE ranks from ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    return bpe.read_ranks(
        os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
    )


def page_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Identify each page's language, using text likelihoods fitted on the documents."""
    model = fit_languages(read_table(spark, folder, "documents").filter(~held_out()))
    return identify_languages(read_table(spark, folder, "pages"), model)


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, whether it contains a benchmark item, as it stands or with other parameters."""
    return contamination_report(
        read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark")
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's quality score and predicted label."""
    scores = score_quality(
        read_table(spark, folder, "documents"), fit_quality_model(spark, folder)
    )
    return _with_prediction(scores, QUALITY_THRESHOLD)


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """Find the ten nearest neighbours, among all embeddings, of each embedding whose id is a multiple of 100."""
    embeddings = read_table(spark, folder, "embeddings")
    return nearest_neighbours(
        embeddings, embeddings.filter(col("vec_id") % QUERY_EVERY == 0), k=10
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's toxicity score, predicted label and matched terms."""
    scores = score_toxicity(
        read_table(spark, folder, "documents"), fit_toxicity_model(spark, folder)
    )
    return _with_prediction(
        scores.withColumn("terms", array_join("terms", " ")), TOXICITY_THRESHOLD
    )


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Classify each page's URL. Pages are unlabelled, so quality predictions on their text serve as pseudo-labels."""
    pages = read_table(spark, folder, "pages")
    texts = pages.select(
        col("url").alias("doc_id"), web.extract_visible_text("html").alias("text")
    ).dropna()
    scores = score_quality(texts, fit_quality_model(spark, folder))
    pseudo_labels = scores.select(
        col("doc_id").alias("url"), (col("score") < QUALITY_THRESHOLD).alias("bad")
    )
    return classify_urls(pages, fit_reputation(pseudo_labels), URL_RULES)


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's hexadecimal fingerprint and the smallest id in its near-duplicate group."""
    groups = near_duplicate_groups(
        read_table(spark, folder, "documents"), shingle_words=3, max_distance=3
    )
    return groups.withColumn("fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0"))


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's text without duplicates of earlier lines, and the number of lines removed."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    return drop_duplicate_lines(documents, count_column="removed_lines")


def token_round_trip(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and the SHA-256 digests of its token ids and decoded bytes."""
    ranks = vocabulary(tokenizer_dir)
    transforms = {
        "ids_sha256": bpe.TokenTransform(_id_digests, "string"),
        "decoded": bpe.build_decoder(spark, ranks),
    }
    return bpe.encode(
        read_table(spark, folder, "documents"), ranks, **transforms
    ).select(
        "doc_id",
        size("token_ids").cast("long").alias("n_tokens"),
        "ids_sha256",
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def _training_labels(spark: SparkSession, folder: str, label_column: str) -> DataFrame:
    return (
        read_table(spark, folder, "labels")
        .select("doc_id", col(label_column).alias("label"))
        .filter(~held_out())
    )


def _with_prediction(scores: DataFrame, threshold: float) -> DataFrame:
    predicted = (col("score") >= threshold).cast("int").alias("predicted")
    extra_columns = scores.drop("doc_id", "score").columns
    return scores.select(
        "doc_id", held_out().alias("held_out"), "score", predicted, *extra_columns
    )


def _id_digests(lists: pa.ListArray) -> pa.Array:
    return pa.array(
        [
            hashlib.sha256(to_numpy(ids.values).astype("<u4")).hexdigest()
            for ids in lists
        ],
        pa.string(),
    )
