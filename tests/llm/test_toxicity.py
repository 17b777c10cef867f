"""Toxicity filter tests. The abusive texts are synthetic test data."""

from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    make_documents_df,
    labels,
    generate_text,
    with_conflicting_columns,
)
from tests.rows import values
from tradelake.llm.automaton import LexiconAutomaton
from tradelake.llm.toxicity import (
    ToxicityModel,
    drop_toxic,
    fit_toxicity,
    score_toxicity,
)

MODEL = ToxicityModel({"nitwit": 1.0, "dunderhead": 1.0, "oaf": 1.0})


def levenshtein(left, right):
    row = list(range(len(right) + 1))
    for i, left_char in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, right_char in enumerate(right):
            row.append(
                min(
                    row[j] + 1,
                    prev_row[j + 1] + 1,
                    prev_row[j] + (left_char != right_char),
                )
            )
    return row[-1]


@settings(database=None, deadline=None, max_examples=300)
@given(
    st.dictionaries(st.text("abé", max_size=6), st.integers(0, 2)),
    st.lists(st.text("abéx", max_size=8)),
)
def test_automaton_matches_reference_edit_distance(max_edits_by_term, words):
    automaton = LexiconAutomaton(
        list(max_edits_by_term), list(max_edits_by_term.values())
    )
    for word in words:
        distances = (
            (index, levenshtein(word, term), max_edits)
            for index, (term, max_edits) in enumerate(max_edits_by_term.items())
        )
        assert sorted(automaton.matches(word)) == [
            (index, edits)
            for index, edits, max_edits in distances
            if edits <= max_edits
        ]


def test_longer_terms_allow_larger_edit_distance(spark):
    words = [
        "NITWIT!!",
        "nittwit",
        "n1tw1t",
        "nit*it",
        "dunderhaed",
        "oaf",
        "oak",
        "nutwat",
    ]
    matched_terms = [
        terms
        for _, terms in values(
            score_toxicity(make_documents_df(spark, words), MODEL), "doc_id", "terms"
        )
    ]
    assert matched_terms == [["nitwit"]] * 4 + [["dunderhead"], ["oaf"], [], []]


def test_context_separates_quotation_from_abuse(spark):
    texts = [
        "you are a nitwit",
        "what a nitwit",
        'a "nitwit" it was',
        'she said "you are a nitwit" and left',
    ]
    unquoted_texts = ['"a" nitwit "b"', 'a stray " nitwit']
    scored_rows = values(
        score_toxicity(make_documents_df(spark, texts + unquoted_texts), MODEL),
        "doc_id",
        "score",
        "quoted_hits",
    )
    targeted_score, untargeted_score, quoted_score, reported_score = (
        score for _, score, _ in scored_rows[:4]
    )
    assert targeted_score > 0.5 > untargeted_score > quoted_score > reported_score
    assert [count for *_, count in scored_rows] == [0, 0, 1, 1, 0, 0]


def test_learned_lexicon_ignores_duplicate_documents_and_similar_benign_words(spark):
    toxic_texts = [
        f"{generate_text(n, 20)} wretch {generate_text(n + 50, 20)} wretch"
        for n in range(12)
    ]
    clean_texts = [f"{generate_text(n, 40)} wrench" for n in range(100, 190)]
    texts = [*toxic_texts, *[toxic_texts[0]] * 10, *clean_texts, "unlabelled"]
    model = fit_toxicity(
        make_documents_df(spark, texts),
        labels(spark, [1] * 22 + [0] * 90 + [None]),
        seed_terms=["Oaf"],
    )
    assert set(model.terms) == {"wretch", "oaf"}
    test_df = make_documents_df(
        spark, ["wrettch wretcch wretsh", "wrench wrench wrench"]
    )
    assert values(drop_toxic(test_df, model), "doc_id") == [1]


def test_handles_edge_case_rows(spark):
    texts = [
        None,
        "",
        f"{generate_text(1, 500) * 700} oaf oaf",
        (3, "oaf oaf"),
        (3, "oaf oaf"),
        (None, "fine"),
    ]
    df = with_conflicting_columns(make_documents_df(spark, texts))
    scores = [
        (doc_id, round(score))
        for doc_id, score in values(score_toxicity(df, MODEL), "doc_id", "score")
    ]
    assert scores == [(0, 0), (1, 0), (2, 1), (3, 1), (3, 1), (None, 0)]
    filtered_df = drop_toxic(df, MODEL)
    assert filtered_df.columns == df.columns and values(filtered_df, "doc_id") == [
        0,
        1,
        None,
    ]


def test_empty_tables(spark):
    model = fit_toxicity(make_documents_df(spark, []), labels(spark, []))
    assert values(
        score_toxicity(make_documents_df(spark, ["oaf"]), model), "score"
    ) == [0]
    assert score_toxicity(make_documents_df(spark, []), MODEL).isEmpty()
