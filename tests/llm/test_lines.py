from itertools import combinations
from random import Random

import pytest

from tests.llm.corpus import make_documents_df, generate_text, with_conflicting_columns
from tests.rows import values
from tradelake.llm.lines import (
    LineSimilarityConfig,
    drop_duplicate_lines,
    find_duplicate_lines,
)


def jaccard(left, right, width=LineSimilarityConfig().shingle_chars):
    a, b = (
        {line[i : i + width] for i in range(max(len(line) - width + 1, 1))}
        for line in (left, right)
    )
    return len(a & b) / len(a | b)


def find_duplicates_brute_force(lines):
    roots = list(range(len(lines)))
    for left, right in combinations(range(len(lines)), 2):
        if roots[left] != roots[right] and jaccard(lines[left], lines[right]) >= 0.8:
            low, high = sorted((roots[left], roots[right]))
            roots = [low if root == high else root for root in roots]
    return [(index, root) for index, root in enumerate(roots) if index != root]


def test_components_match_brute_force_with_sliced_buckets(spark, shuffled_joins):
    rng, lines = Random(2), []
    for group_id in range(6):
        words = generate_text(group_id, 40).replace("a", "😀").split()
        for step in range(20):
            for edit in range(rng.choice([0, 1, 1, 2, 4])):
                words[rng.randrange(40)] = generate_text(
                    1000 * group_id + 10 * step + edit, 1
                )
            lines.append(" ".join(words))
    rng.shuffle(lines)
    expected = find_duplicates_brute_force(lines)
    assert (
        any(jaccard(lines[index], lines[root]) < 0.6 for index, root in expected)
        and len(expected) < 110
    )
    texts = ["\n".join(lines[start : start + 3]) for start in range(0, len(lines), 3)]
    duplicates_df = find_duplicate_lines(
        make_documents_df(spark, texts), LineSimilarityConfig(bucket_slice=2)
    )
    expected_positions = [
        (*divmod(index, 3), *divmod(root, 3)) for index, root in expected
    ]
    assert (
        values(duplicates_df, "doc_id", "line_no", "kept_doc_id", "kept_line_no")
        == expected_positions
    )


def test_handles_edge_case_rows_and_preserves_columns(spark):
    long_text = generate_text(1, 30_000)
    texts = [
        None,
        "",
        "ok\n\n \nok\r\nend\n",
        "ok",
        *[(4, "new\nend")] * 2,
        (None, "ok"),
        long_text,
        f"{long_text}!\nx",
    ]
    docs_df = with_conflicting_columns(make_documents_df(spark, texts))
    deduped_df = drop_duplicate_lines(docs_df, count_column="removed")
    assert deduped_df.columns == [*docs_df.columns, "removed"] and set(
        values(deduped_df, "gone")
    ) == {"gone"}
    assert values(deduped_df, "doc_id", "text", "removed") == [
        (0, None, 0),
        (1, "", 0),
        (2, "ok\n\n \nend\n", 1),
        (3, "", 1),
        (4, "new", 1),
        (4, "new", 1),
        (7, long_text, 0),
        (8, "x", 1),
        (None, "ok", 0),
    ]


def test_lines_below_min_chars_are_not_deduplicated(spark):
    deduped_df = drop_duplicate_lines(
        make_documents_df(spark, ["}\nreturn\n}\nreturn"]),
        LineSimilarityConfig(min_chars=2),
    )
    assert values(deduped_df, "text") == ["}\nreturn\n}"]


def test_empty_input_returns_empty_output(spark):
    assert drop_duplicate_lines(make_documents_df(spark, [])).isEmpty()


def test_default_bands_have_high_recall_at_the_threshold():
    assert LineSimilarityConfig().recall(0.8) > 0.995
    with pytest.raises(ValueError, match="threshold"):
        LineSimilarityConfig(threshold=0)
