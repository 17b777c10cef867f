import numpy as np
import pytest

from tests.llm.corpus import (
    make_documents_df,
    labels,
    generate_text,
    with_conflicting_columns,
)
from tests.rows import values
from tradelake.llm.quality import QualityModel, fit_quality, score_quality

# Transformations that turn clean text into low-quality examples.
TEXT_CORRUPTIONS = (
    lambda text: text.upper().replace(" ", "!! "),
    lambda text: text.replace(" ", " > "),
    lambda text: " ".join(text.split()[:3] * 20),
)
HIGH_QUALITY_TEXTS = [f"{generate_text(seed, 60).capitalize()}." for seed in range(30)]
LOW_QUALITY_TEXTS = [
    TEXT_CORRUPTIONS[seed % 3](generate_text(seed, 60)) for seed in range(30, 60)
]


@pytest.fixture(scope="module")
def model(spark):
    return fit_quality(
        make_documents_df(
            spark, [*HIGH_QUALITY_TEXTS, *LOW_QUALITY_TEXTS, "", "no label"]
        ),
        labels(spark, [1] * 30 + [0] * 30 + [1, None]),
    )


def collect_quality_scores(df, model, **options):
    return [
        score
        for _, score in values(score_quality(df, model, **options), "doc_id", "score")
    ]


def test_model_generalizes_to_unseen_texts(spark, model):
    text = generate_text(99, 80)
    clean_score, *corrupted_scores = collect_quality_scores(
        make_documents_df(
            spark, [text, *(corrupt(text) for corrupt in TEXT_CORRUPTIONS)]
        ),
        model,
    )
    assert clean_score > 0.9 and max(corrupted_scores) < 0.3


def test_scores_match_brute_force_cosine_knn(spark, model):
    relabelled_model = QualityModel(
        model.projection, model.vectors, np.arange(60) % 2.0
    )
    expected = []
    for vector in model.vectors:
        nearest = sorted(
            zip(model.vectors @ vector, relabelled_model.labels), reverse=True
        )[:5]
        expected.append(
            sum(cosine**2 * label for cosine, label in nearest)
            / sum(cosine**2 for cosine, _ in nearest)
        )
    assert collect_quality_scores(
        make_documents_df(spark, HIGH_QUALITY_TEXTS + LOW_QUALITY_TEXTS),
        relabelled_model,
        neighbours=5,
        sharpness=2,
    ) == pytest.approx(expected)


def test_knn_includes_all_tied_neighbours(spark, model):
    tied_model = QualityModel(
        model.projection, model.vectors[[0] * 4], np.array([1.0, 0, 0, 0])
    )
    assert collect_quality_scores(
        make_documents_df(spark, HIGH_QUALITY_TEXTS[:1]), tied_model, neighbours=1
    ) == [0.25]


def test_handles_edge_case_rows(spark, model):
    texts = [
        None,
        " ",
        generate_text(1, 200_000),
        (3, LOW_QUALITY_TEXTS[0]),
        (3, LOW_QUALITY_TEXTS[0]),
        (None, HIGH_QUALITY_TEXTS[0]),
    ]
    assert list(
        map(
            round,
            collect_quality_scores(
                with_conflicting_columns(make_documents_df(spark, texts)), model
            ),
        )
    ) == [0, 0, 1, 0, 0, 1]


def test_fit_respects_max_examples(spark):
    assert fit_quality(
        make_documents_df(spark, HIGH_QUALITY_TEXTS),
        labels(spark, [1] * 30),
        4,
        max_examples=7,
    ).vectors.shape == (7, 4)


def test_empty_tables(spark, model):
    assert collect_quality_scores(
        make_documents_df(spark, ["text", ""]),
        fit_quality(make_documents_df(spark, []), labels(spark, [])),
    ) == [0.5, 0]
    assert collect_quality_scores(make_documents_df(spark, []), model) == []
