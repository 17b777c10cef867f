"""Tests for chat template formatting and parsing. All conversations are synthetic."""

from hashlib import sha256
from random import Random

import pytest

from tests.llm.corpus import generate_text, table, with_conflicting_columns
from tests.rows import values
from tradelake.llm.chat import (
    ChatTemplate,
    format_conversations,
    compute_conversation_digests,
)

DIGEST_COLUMNS = ("conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256")


def make_turns_df(spark, rows):
    return table(spark, rows, "conv_id long, turn long, role string, text string")


def compute_expected_digests(conv_id, turns):
    transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
    loss_text = "".join(text for role, text in turns if role == "assistant")
    return (
        conv_id,
        len(turns),
        sha256(transcript.encode()).hexdigest(),
        len(loss_text),
        sha256(loss_text.encode()).hexdigest(),
    )


def test_only_conflicting_texts_are_escaped(spark):
    turns = [
        ("user", r"C:\temp 😀 a: b"),
        ("assistant", r"### \d </turn>"),
        ("assistant", r"\### a"),
    ]
    turns_df = make_turns_df(
        spark, [(1, index, *turn) for index, turn in enumerate(turns)]
    )
    ((formatted, spans),) = values(
        format_conversations(turns_df), "formatted", "loss_spans"
    )
    assert formatted.splitlines() == [
        r"### user: C:\temp 😀 a: b</turn>",
        r"### assistant: #\## \d <\/turn></turn>",
        r"### assistant: \\#\## a</turn>",
    ]
    assert [formatted[span["start"] :][: span["length"]] for span in spans] == [
        r"#\## \d <\/turn>",
        r"\\#\## a",
    ]


@pytest.mark.parametrize(
    "template", [ChatTemplate(), ChatTemplate("<|start|>", "\n", "<|end|>\n")]
)
def test_adversarial_turns_round_trip_across_parts(spark, template):
    rng = Random(4)
    delimiters = [template.opening, template.closing, *template.controls]
    fragments = [
        *delimiters,
        *"".join(delimiters),
        "\\",
        "\\",
        "$1",
        "é😀",
        "\r",
        "assistant",
        ": ",
    ]

    def generate_fuzz_text(max_fragments):
        return "".join(rng.choices(fragments, k=rng.randint(0, max_fragments)))

    def generate_role():
        return rng.choice(
            ["user", "assistant", generate_fuzz_text(3).replace("\n", "")]
        )

    conversations = [
        [(generate_role(), generate_fuzz_text(8)) for _ in range(rng.randint(1, 7))]
        for _ in range(300)
    ]
    rows = [
        (conv_id, i, *turn)
        for conv_id, turns in enumerate(conversations)
        for i, turn in enumerate(turns)
    ]
    formatted_df = format_conversations(
        make_turns_df(spark, rng.sample(rows, len(rows))), template, turns_per_part=3
    )
    assert values(
        compute_conversation_digests(formatted_df, template), *DIGEST_COLUMNS
    ) == [compute_expected_digests(*conv) for conv in enumerate(conversations)]


def test_parser_returns_null_for_malformed_input(spark):
    texts = [
        "### a: b",
        "a: b</turn>\n",
        "### a</turn>\n",
        "### a: ### b: c</turn>\n",
        "### a: b</turn>\nrest",
    ]
    df = table(spark, [(text,) for text in texts], "text string")
    assert (
        values(df.select(ChatTemplate().parse(df.text).alias("turns")), "turns")
        == [None] * 5
    )


def test_handles_null_duplicate_and_long_turns(spark):
    long_text = generate_text(1, 500) * 300 + "\\" * 50_001 + "</turn>"
    turns = [
        ("", ""),
        ("assistant", "b"),
        ("assistant", "b"),
        ("user", "a"),
        ("assistant", long_text),
    ]
    rows = [
        (1, None, *turns[4]),
        (1, 2, *turns[3]),
        *[(1, 2, *turns[1])] * 2,
        (1, -5, None, None),
    ]
    rows.append((None, 0, "x", ""))
    digests_df = compute_conversation_digests(
        format_conversations(with_conflicting_columns(make_turns_df(spark, rows)))
    )
    assert values(digests_df, *DIGEST_COLUMNS) == [
        compute_expected_digests(1, turns),
        compute_expected_digests(None, [("x", "")]),
    ]


def test_raises_when_template_cannot_represent_turn(spark):
    with pytest.raises(Exception, match="cannot express a turn of conversation 7"):
        format_conversations(
            make_turns_df(spark, [(7, 0, "two\nlines", "")]),
            ChatTemplate("<s>", "\n", "</s>"),
        ).collect()


def test_handles_empty_input_and_plan_has_no_python_udfs(spark, capsys):
    assert compute_conversation_digests(
        format_conversations(make_turns_df(spark, []))
    ).isEmpty()
    compute_conversation_digests(
        format_conversations(make_turns_df(spark, [(1, 0, "user", "hi")]))
    ).explain()
    assert "Python" not in capsys.readouterr().out
