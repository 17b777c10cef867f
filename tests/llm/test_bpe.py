import hashlib
import struct

import pyarrow.parquet as pq
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    make_documents_df,
    generate_text,
    table,
    with_conflicting_columns,
)
from tests.rows import values
from tradelake.llm import bpe
from tradelake.llm.queries import token_round_trip, vocabulary


@pytest.fixture(scope="module")
def ranks():
    return vocabulary()


@pytest.fixture(scope="module")
def expected_ids(ranks):
    encoding = tiktoken.Encoding(
        "test", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return lambda text: encoding.encode_ordinary(text or "")


@settings(database=None, deadline=None, max_examples=500)
@given(
    st.text(
        "aaeest'lL 1٣²é日😀\u0301\n\r\t\x00\x0b\x1c\x85\xa0\u180e\u2028\u200b\ufeff!=",
        max_size=40,
    )
)
def test_word_splitting_and_encoding_match_tiktoken(ranks, expected_ids, text):
    words = regex.findall(bpe.SPLIT_PATTERN, text)
    assert [
        token for word in words for token in bpe.encode_word(word.encode(), ranks)
    ] == expected_ids(text)


def test_edge_case_texts_round_trip_across_multiple_blocks(
    spark, ranks, expected_ids, shuffled_joins
):
    texts = [
        None,
        "",
        generate_text(1, 500) * 700,
        "a" * 20_001,
        " \n\n  x  ",
        "<|endoftext|> it's 日本語",
        "\x00",
    ]
    rows = [*enumerate(texts), (6, "\x00"), (None, "no id")]
    encoded_df = bpe.encode(
        with_conflicting_columns(make_documents_df(spark, rows)), ranks, block_chars=1
    )
    actual = values(bpe.decode(encoded_df, ranks), "doc_id", "token_ids", "decoded")
    assert actual == [
        (doc_id, expected_ids(text), (text or "").encode()) for doc_id, text in rows
    ]


@pytest.mark.parametrize("texts", [[], [None, ""]])
def test_round_trip_handles_input_without_words(spark, ranks, texts):
    assert values(
        bpe.decode(bpe.encode(make_documents_df(spark, texts), ranks), ranks), "decoded"
    ) == [b""] * len(texts)


def test_unknown_ids_decode_to_null(spark, ranks):
    token_id_lists = [[ranks[b"a"]], None, [-1], [10**6], [None]]
    decoded_df = bpe.decode(
        table(spark, list(enumerate(token_id_lists)), "n long, token_ids array<int>"),
        ranks,
    )
    assert values(decoded_df, "n", "decoded") == [
        (0, b"a"),
        (1, None),
        (2, None),
        (3, None),
        (4, None),
    ]


def test_vocabulary_must_cover_all_bytes(spark):
    with pytest.raises(ValueError, match="256 bytes"):
        bpe.encode(make_documents_df(spark, []), {b"a": 0})


def test_sample_corpus_digests_match_reference(spark, sample_tables, expected_ids):
    def compute_digests(row):
        ids = expected_ids(row["text"])
        packed = struct.pack(f"<{len(ids)}I", *ids)
        return (
            row["doc_id"],
            len(ids),
            *(
                hashlib.sha256(data).hexdigest()
                for data in (packed, row["text"].encode())
            ),
        )

    report_df = token_round_trip(spark, sample_tables)
    expected = map(
        compute_digests, pq.read_table(f"{sample_tables}/documents.parquet").to_pylist()
    )
    assert values(report_df, *report_df.columns) == sorted(expected)
