"""Evaluate the model-based reports against held-out labels from the sample corpus."""

from zlib import crc32

import pyarrow.parquet as pq
import pytest

from tests.compare import assert_tables_equal
from tests.rows import values
from tradelake.llm import queries


@pytest.mark.parametrize(
    ("report", "label", "rare"),
    [(queries.quality_scores, "quality", 0), (queries.toxicity_scores, "toxic", 1)],
)
def test_minority_class_f1_exceeds_threshold(
    spark, large_sample_tables, report, label, rare
):
    labels_df = queries.read_table(spark, large_sample_tables, "labels")
    rows = values(
        report(spark, large_sample_tables).join(labels_df, "doc_id"),
        "doc_id",
        "held_out",
        "predicted",
        label,
    )
    assert all(
        held_out == (crc32(str(doc_id).encode()) % 5 == 0)
        for doc_id, held_out, *_ in rows
    )
    outcomes = [
        (predicted == rare, actual == rare)
        for _, held_out, predicted, actual in rows
        if held_out
    ]
    assert 2 * outcomes.count((True, True)) / sum(map(sum, outcomes)) > 0.9


@pytest.mark.parametrize("report", [queries.quality_scores, queries.toxicity_scores])
def test_scores_are_independent_of_held_out_labels_and_extra_columns(
    spark, sample_tables, tmp_path, report
):
    labels_pdf = pq.read_table(f"{sample_tables}/labels.parquet").to_pandas()
    held_out_mask = [
        crc32(str(doc_id).encode()) % 5 == 0 for doc_id in labels_pdf.doc_id
    ]
    labels_pdf.loc[held_out_mask, ["quality", "toxic"]] ^= 1
    labels_pdf.to_parquet(tmp_path / "labels.parquet")
    docs_table = pq.read_table(
        f"{sample_tables}/documents.parquet", columns=["doc_id", "text"]
    )
    pq.write_table(docs_table, tmp_path / "documents.parquet")
    assert_tables_equal(report(spark, str(tmp_path)), report(spark, sample_tables))


def test_detected_languages_match_declared_languages(spark, sample_tables):
    rows = values(
        queries.page_languages(spark, sample_tables),
        "text_language",
        "language",
        "declared_language",
    )
    assert sum(
        text_lang == declared_lang for text_lang, _, declared_lang in rows
    ) > 0.97 * len(rows)
    assert sum(
        combined_lang == declared_lang for _, combined_lang, declared_lang in rows
    ) > 0.99 * len(rows)
