"""Tests for web page language identification. All URLs and pages are synthetic."""

import pytest

from tests.llm.corpus import table, with_conflicting_columns
from tests.rows import values
from tradelake.llm import web
from tradelake.llm.language import fit_languages, identify_languages

TEXTS_BY_LANGUAGE = {
    "de": "das wetter ist heute schön und wir gehen mit den kindern durch den wald zum hotel",
    "en": "the weather is fine today and we walk with the children through the woods to the hotel",
    "fr": "le temps est très beau et nous allons avec les enfants à travers la forêt vers cet hotel",
}


def make_pages_df(spark, rows):
    return table(spark, rows, "page_id string, url string, html string")


def make_labelled_df(spark, rows):
    return table(spark, rows, "doc_id long, lang string, text string")


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (doc_id, *example)
        for doc_id, example in enumerate(
            [*TEXTS_BY_LANGUAGE.items(), (None, "x"), ("xx", None)]
        )
    ]
    return fit_languages(with_conflicting_columns(make_labelled_df(spark, rows)))


@pytest.fixture(scope="module")
def found(spark, model):
    language_by_host = {
        "wald.example.com": "de",
        "www.foret.com": "fr",
        "woods.com": "en",
    }
    rows = [
        (None, f"http://{host}/", f'<html lang="en">{TEXTS_BY_LANGUAGE[lang]}')
        for host, lang in language_by_host.items()
    ] * 20
    rows += [
        (
            "text beats markup and host",
            "http://woods.com/",
            f'<html lang="en">{TEXTS_BY_LANGUAGE["fr"]}',
        ),
        (
            "scripts are not text",
            "http://new.net/",
            f"<script>{TEXTS_BY_LANGUAGE['en'] * 9}</script>{TEXTS_BY_LANGUAGE['de']}",
        ),
        ("host", "http://wald.example.com/", "hotel"),
        (
            "host beats a default declaration",
            "http://wald.example.com/",
            '<html lang="en">',
        ),
        ("domain", "http://shop.foret.com/", "123"),
        ("suffix", "http://neu.fr/", None),
        ("markup", "http://other.org/", "<HTML LANG='FR-ca'>"),
        (
            "very long",
            None,
            f"{TEXTS_BY_LANGUAGE['de']} " * 10 + f"{TEXTS_BY_LANGUAGE['fr']} " * 30_000,
        ),
    ]
    return {
        row.page_id: row
        for row in identify_languages(
            with_conflicting_columns(make_pages_df(spark, rows)), model
        ).collect()
    }


@pytest.mark.parametrize(
    ("page", "language"),
    [
        ("text beats markup and host", "fr"),
        ("scripts are not text", "de"),
        ("host", "de"),
        ("host beats a default declaration", "de"),
        ("domain", "fr"),
        ("suffix", "fr"),
        ("markup", "fr"),
        ("very long", "fr"),
    ],
)
def test_strongest_signal_determines_language(found, page, language):
    assert found[page].language == language and 0.5 < found[page].confidence <= 1


def test_prior_excludes_current_page_and_ties_resolve_to_first_language(
    spark, model, shuffled_joins
):
    pages_df = make_pages_df(
        spark,
        [
            ("a", "http://a.com", TEXTS_BY_LANGUAGE["fr"]),
            ("b", None, None),
            ("b", None, None),
        ],
    )
    actual = values(
        identify_languages(pages_df, model),
        "page_id",
        "language",
        "text_language",
        "prior_language",
    )
    assert actual == [("a", "fr", "fr", "de"), *[("b", "und", None, "fr")] * 2]


def test_handles_empty_pages_or_training_data(spark, model):
    assert identify_languages(make_pages_df(spark, []), model).isEmpty()
    result_df = identify_languages(
        make_pages_df(spark, [("a", "http://a.de", "text")]),
        fit_languages(make_labelled_df(spark, [])),
    )
    assert values(result_df, "language", "confidence") == [("und", 0)]


def test_extracts_visible_text_and_declared_language(spark):
    markup = '<meta content="es-MX" http-equiv="Content-Language">1 < 2<!-- <b> -->&amp;lt;<style>p</style><script>x'
    pages_df = make_pages_df(spark, [("a", None, markup)])
    text, language = pages_df.select(
        web.extract_visible_text("html"), web.declared_language("html")
    ).first()
    assert (text.split(), language) == (["1", "<", "2", "&lt;"], "es")
