import pytest

from tests.llm.corpus import (
    make_documents_df,
    generate_text,
    table,
    with_conflicting_columns,
)
from tests.rows import values
from tradelake.llm.decontamination import (
    contamination_report,
    drop_contaminated,
    find_leaks,
)

# Synthetic benchmark items.
WORD_PROBLEM = "Ann walks 3 miles to school and Tom walks 5 miles. How much farther than Ann does Tom walk on his way?"
SHORT_QUESTION = "Name the capital of the moon."
ARITHMETIC_PROBLEM = "12 + 7 * 3 - 45 / 9 = 28"
BENCHMARK_ITEMS = [
    (1, WORD_PROBLEM),
    (2, SHORT_QUESTION),
    (3, ARITHMETIC_PROBLEM),
    (4, "Why?"),
    (5, None),
    (6, generate_text(7, 60)),
]

CONTAMINATED_CASES = {
    "verbatim": (WORD_PROBLEM, 1),
    "upper case": (WORD_PROBLEM.upper(), 1),
    "other layout": (WORD_PROBLEM.lower().replace(" ", " |\n"), 1),
    "other parameters": (
        "Mary Jo walks twenty five km to school and Li walks 1,200.5km. "
        "How much farther than Mary Jo does Li walk on her way?",
        1,
    ),
    "short item": (SHORT_QUESTION, 2),
    "only numbers": (ARITHMETIC_PROBLEM, 3),
    "a long excerpt": (" ".join(generate_text(7, 60).split()[20:35]), 6),
    "inserted words": (generate_text(7, 60).replace(" ", " so ", 3), 6),
}
CLEAN_CASES = {
    "inconsistent names": "Eve walks 4 km to school and Max walks 9 km. How much farther than Joe does Kim walk?",
    "merged names": "Eve walks 4 km to school and Eve walks 9 km. How much farther than Eve does Eve walk?",
    "a common phrase": " ".join(generate_text(7, 60).split()[20:29]),
    "other numbers": "1 2 3 4 5 6 7 8 9 10 11 12 13 14",
    "too short to tell": "Why?",
}


def make_benchmark_df(spark, items=BENCHMARK_ITEMS):
    return table(spark, items, "item_id long, text string")


@pytest.fixture(scope="module")
def leaks(spark):
    passages = {
        name: text for name, (text, _) in CONTAMINATED_CASES.items()
    } | CLEAN_CASES
    rows = [
        (name, f"{generate_text(1, 30)}, so {passage} and {generate_text(2, 30)}")
        for name, passage in passages.items()
    ]
    matches = find_leaks(
        table(spark, rows, "doc_id string, text string"), make_benchmark_df(spark)
    ).collect()
    return {name: [row for row in matches if row.doc_id == name] for name in passages}


@pytest.mark.parametrize("name", CONTAMINATED_CASES)
def test_detects_benchmark_leak(leaks, name):
    assert [row.item_id for row in leaks[name]] == [CONTAMINATED_CASES[name][1]]


@pytest.mark.parametrize("name", CLEAN_CASES)
def test_similar_clean_text_is_not_flagged(leaks, name):
    assert leaks[name] == []


def test_leak_reports_coverage_and_substitutions(leaks):
    (verbatim,), (modified,) = leaks["verbatim"], leaks["other parameters"]
    assert (verbatim.coverage, verbatim.substitutions, modified.coverage) == (1, [], 1)
    assert dict(modified.substitutions) == {
        "ann": "mary",
        "tom": "li",
        "3": "twenty",
        "5": "1,200.5",
        "miles": "km",
    }


def test_handles_edge_case_rows(spark, shuffled_joins):
    problem_halves = WORD_PROBLEM.split(" miles. ")
    texts = [
        None,
        "",
        *problem_halves,
        f"{generate_text(3, 500) * 700} {WORD_PROBLEM}",
        (5, WORD_PROBLEM),
        (5, WORD_PROBLEM),
        (None, WORD_PROBLEM),
    ]
    docs_df = with_conflicting_columns(make_documents_df(spark, texts))
    benchmark_df = with_conflicting_columns(
        make_benchmark_df(
            spark, [*BENCHMARK_ITEMS, (1, WORD_PROBLEM), (0, WORD_PROBLEM)]
        )
    )
    report = values(
        contamination_report(docs_df, benchmark_df),
        "doc_id",
        "contaminated",
        "n_items",
        "item_id",
    )
    clean = (False, 0, None)
    contaminated = (True, 2, 0)
    assert report == [
        *((n, *clean) for n in range(4)),
        *((n, *contaminated) for n in (4, 5, 5)),
        (None, *clean),
    ]
    filtered_df = drop_contaminated(docs_df, benchmark_df)
    assert filtered_df.columns == docs_df.columns and values(filtered_df, "doc_id") == [
        0,
        1,
        2,
        3,
        None,
    ]


def test_handles_empty_documents_or_benchmark(spark):
    assert contamination_report(
        make_documents_df(spark, []), make_benchmark_df(spark)
    ).isEmpty()
    assert values(
        contamination_report(
            make_documents_df(spark, [WORD_PROBLEM]), make_benchmark_df(spark, [])
        ),
        "contaminated",
    ) == [False]
