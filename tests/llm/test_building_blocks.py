from pathlib import Path
from random import Random

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from tests.llm.corpus import make_documents_df, labels, table
from tests.rows import values
from tradelake.llm.batches import slice_by_size, iter_text_slices, tokenize
from tradelake.llm.samples import bounded_sample, labelled_texts
from tradelake.llm.storage import materialize, workspace
from tradelake.llm.unionfind import UnionFind


def tokenize_to_lists(texts, **options):
    tokens = tokenize(texts, **options)
    words = tokens.vocabulary.take(tokens.codes).to_pylist()
    return [
        words[start:stop] for start, stop in zip(tokens.offsets, tokens.offsets[1:])
    ]


def test_tokenize_groups_tokens_by_input_text():
    assert tokenize_to_lists(["Été 2x!!", "", " ", "日本a"]) == [
        ["Été", "2x", "!", "!"],
        [],
        [],
        ["日", "本", "a"],
    ]
    assert tokenize_to_lists(["st*pid*"], joiners="*") == [["st*pid", "*"]]
    quantity_tokens = tokenize_to_lists(
        ["1,250.5kg, a.b"], symbols=False, joiners=".,", split_digits=True
    )
    assert quantity_tokens == [["1,250.5", "kg", "a", "b"]]


@settings(database=None, deadline=None)
@given(st.lists(st.text(), max_size=4))
def test_tokenize_preserves_non_whitespace_characters(texts):
    assert ["".join(tokens) for tokens in tokenize_to_lists(texts)] == [
        "".join(text.split()) for text in texts
    ]


def test_slice_by_size_includes_oversized_items():
    assert list(slice_by_size(np.array([4, 4, 30, 0, 1]), 8)) == [
        slice(0, 2),
        slice(2, 3),
        slice(3, 5),
    ]


def test_iter_text_slices_handles_nulls_and_invalid_utf8():
    # Deliberately invalid UTF-8.
    ((_, texts),) = iter_text_slices(pa.array([None, b"a\xff"]).view(pa.string()))
    assert texts == ["", "a\ufffd"]


def test_only_small_tables_are_broadcast_and_workspace_is_deleted_on_exit(
    spark, monkeypatch
):
    monkeypatch.setattr("tradelake.llm.storage.BROADCAST_BYTES", 1000)
    with workspace(spark) as work_dir:
        small, large = (
            materialize(make_documents_df(spark, ["x" * size]), work_dir)
            for size in (10, 1000)
        )
        assert (small.count, small.size) == (1, 26)
        assert small.join_side is not small.rows and large.join_side is large.rows
        assert Path(work_dir.removeprefix("file:")).exists()
    assert not Path(work_dir.removeprefix("file:")).exists()


def test_union_find_merges_shuffled_chain_and_incremental_edges(spark, shuffled_joins):
    chain = Random(3).sample(range(10, 50), 40)
    with workspace(spark) as work_dir:
        union_find = UnionFind(work_dir)
        union_find.union(
            table(
                spark,
                [*zip(chain, chain[1:]), (1, 2), (3, 3), (4, None)],
                "a long, b long",
            )
        )
        union_find.union(table(spark, [(49, 2)], "a long, b long"))
        roots = dict(
            values(union_find.find(spark.range(50), "id", "root"), "id", "root")
        )
    assert roots == {node: 1 if node == 2 or node >= 10 else node for node in range(50)}


def test_sample_is_bounded_and_independent_of_partitioning(spark):
    samples = [
        values(bounded_sample(spark.range(0, 5000, 1, partitions), "id", 20), "id")
        for partitions in (1, 7)
    ]
    assert len(samples[0]) == 20 and samples[0] == samples[1]


def test_labelled_texts_skips_invalid_labels_and_deduplicates(spark):
    labels_df = labels(spark, [0, None, 7, 0]).union(labels(spark, [1]))
    docs_df = make_documents_df(spark, ["a", "b", "c", "d", (3, "d")]).withColumn(
        "label", lit("other")
    )
    assert values(labelled_texts(docs_df, labels_df, 10), "text", "label") == [
        ("a", 1),
        ("d", 0),
    ]
