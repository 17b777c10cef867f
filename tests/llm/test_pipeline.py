"""End-to-end pipeline tests on a synthetic corpus with one injected test case per stage."""

from hashlib import sha256

import pytest

import corpus_pipeline
from tests.llm.corpus import (
    make_documents_df,
    generate_text,
    table,
    with_conflicting_columns,
)
from tests.rows import values
from tradelake.session import checkpoint

ITEM = generate_text(500, 25)
FOOTER = generate_text(501, 60)
ARTICLE = generate_text(502, 300)
CLEAN_TEXTS = [generate_text(seed, 50) for seed in range(60)]
TOXIC_TEXTS = [
    f"{generate_text(seed, 20)} wretch {generate_text(seed + 50, 20)} wretch"
    for seed in range(100, 115)
]
INJECTED_TEXTS = [
    f"{generate_text(200, 30)}\n{FOOTER}",
    f"{FOOTER} too\n{generate_text(201, 30)}",
    ARTICLE,
    ARTICLE.upper(),
    f"{generate_text(202, 30)} {ITEM}",
]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    root = tmp_path_factory.mktemp("corpus")
    label_rows = [
        (doc_id, int(text in TOXIC_TEXTS))
        for doc_id, text in enumerate(CLEAN_TEXTS + TOXIC_TEXTS)
    ]
    make_documents_df(spark, CLEAN_TEXTS + TOXIC_TEXTS + INJECTED_TEXTS).write.parquet(
        str(root / "documents.parquet")
    )
    table(spark, label_rows, "doc_id long, toxic int").write.parquet(
        str(root / "labels.parquet")
    )
    table(spark, [(0, ITEM)], "item_id long, text string").write.parquet(
        str(root / "benchmark.parquet")
    )
    return str(root)


def test_removes_injected_cases_and_preserves_clean_documents(spark, folder):
    expected = [
        *enumerate(CLEAN_TEXTS),
        (75, INJECTED_TEXTS[0]),
        (76, generate_text(201, 30)),
        (77, ARTICLE),
    ]
    actual = values(corpus_pipeline.run(spark, folder), "doc_id", "decoded_sha256")
    assert actual == [
        (doc_id, sha256(text.encode()).hexdigest()) for doc_id, text in expected
    ]


def apply_filter_stages(spark, docs_df, sf_dir):
    for _, stage in corpus_pipeline.STAGES[:-1]:
        filtered_df = checkpoint(stage(spark, docs_df, sf_dir))
        assert filtered_df.dtypes == docs_df.dtypes
        docs_df = filtered_df
    return docs_df


def test_stages_handle_edge_case_rows_and_filters_preserve_schema(spark, folder):
    long_text = generate_text(1000, 40_000)
    rows = [
        (1, None, None),
        (2, "", 0),
        *[(3, "a\na", 3)] * 2,
        (None, "no id", None),
        (4, long_text, len(long_text)),
    ]
    docs_df = with_conflicting_columns(
        table(spark, rows, "doc_id long, text string, n_chars long")
    )
    filtered_df = apply_filter_stages(spark, docs_df, folder)
    assert values(filtered_df, "doc_id", "n_chars") == [
        (1, None),
        (3, 1),
        (4, len(long_text)),
        (None, 5),
    ]
    assert values(
        corpus_pipeline.encode_tokens(spark, filtered_df, folder), "doc_id", "n_tokens"
    )[:2] == [(1, 0), (3, 1)]


def test_all_stages_handle_empty_input(spark, folder):
    filtered_df = apply_filter_stages(spark, make_documents_df(spark, []), folder)
    assert corpus_pipeline.encode_tokens(spark, filtered_df, folder).isEmpty()
