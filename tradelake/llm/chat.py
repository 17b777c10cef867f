"""Render conversations as training text with round-trip validation, using only DataFrame functions.

The grammar is ``(opening role separator text closing)*``, where neither role nor text contains a control string.
A backslash before another backslash, or before the second character of a control string, is an escape and is
removed during parsing. Each turn is rendered, parsed and compared with its source, with progressively stronger
escaping until the two match. Ordinary text, including code and file paths, therefore appears unchanged.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    element_at,
    floor,
    forall,
    get,
    lit,
    raise_error,
    regexp_replace,
    replace,
    sha2,
    size,
    sort_array,
    split,
    struct,
    substr,
    transform,
    when,
)


@dataclass(frozen=True)
class ChatTemplate:
    """Delimiters for a turn. The control strings are ``opening`` and ``closing`` without trailing newlines."""

    opening: str = "### "
    separator: str = ": "
    closing: str = "</turn>\n"

    def __post_init__(self):
        delimiters = (self.opening, self.separator, self.closing)
        if (
            any("\\" in delim for delim in delimiters)
            or not self.separator
            or min(map(len, self.controls)) < 2
        ):
            raise ValueError(
                "control strings need two characters, and no mark may be empty or hold a backslash"
            )

    @property
    def controls(self) -> list[str]:
        """The control strings, which must not appear in a rendered role or text."""
        return [self.opening.rstrip("\n"), self.closing.rstrip("\n")]

    def parse(self, formatted: Column) -> Column:
        """Parse rendered text into the ``role`` and ``text`` of each turn, or null if it violates the grammar."""
        segments = split(formatted, _escape_regex(self.closing))

        def parse_turns(parts: Column) -> Column:
            return when(
                element_at(parts, -1) == "",
                transform(F.slice(parts, 1, size(parts) - 1), self._turn),
            )

        return _bind_once(
            _bind_once(segments, parse_turns),
            lambda turns: when(forall(turns, lambda t: t.isNotNull()), turns),
        )

    def unescape(self, escaped: Column) -> Column:
        """Restore the original value of a rendered role or text."""
        escapable_chars = "".join(
            _escape_regex(delim[1:2]) for delim in (*self.controls, self.separator)
        )
        return regexp_replace(escaped, rf"\\([\\{escapable_chars}])", "$1")

    def render(self, role: Column, text: Column) -> Column:
        """Render a turn's ``head`` and ``body`` with the least escaping that round-trips, or null if none does."""
        expected = array(struct(role.alias("role"), text.alias("text")))

        def validate_round_trip(turn: Column) -> Column:
            return when(
                self.parse(concat(turn["head"], turn["body"], lit(self.closing)))
                == expected,
                turn,
            )

        role_variants = _build_escape_variants(role, [*self.controls, self.separator])
        candidates = (
            struct(
                concat(lit(self.opening), head, lit(self.separator)).alias("head"),
                body.alias("body"),
            )
            for head, body in zip(
                role_variants, _build_escape_variants(text, self.controls), strict=True
            )
        )
        return coalesce(
            *(_bind_once(candidate, validate_round_trip) for candidate in candidates)
        )

    def _turn(self, segment: Column) -> Column:
        def parse_fields(parts: Column) -> Column:
            role, text = get(parts, 0), get(parts, 1)
            is_valid = segment.startswith(self.opening)
            for control in self.controls:
                is_valid &= ~role.contains(control) & ~text.contains(control)
            return when(
                is_valid,
                struct(
                    self.unescape(role).alias("role"), self.unescape(text).alias("text")
                ),
            )

        return _bind_once(
            split(
                substr(segment, lit(len(self.opening) + 1)),
                _escape_regex(self.separator),
                2,
            ),
            parse_fields,
        )


def format_conversations(
    turns_df: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    trained_roles: Sequence[str] = ("assistant",),
    turns_per_part: int = 512,
) -> DataFrame:
    """Render conversations as rows of ``conv_id``, ``part``, ``formatted`` text and ``loss_spans``.

    ``turns_df`` must have the columns ``conv_id``, ``turn``, ``role`` and ``text``.

    Each loss span gives the zero-based ``start`` and the ``length``, in code points, of a trained role's text. Each
    range of ``turns_per_part`` turn numbers becomes a separate row, so a very long conversation is never collected
    in one task. Concatenating a conversation's parts in order gives its full text.

    A null role or text is treated as empty. Turns with a null number form a final, null part, and ties on turn
    number are broken by role and text. Duplicate rows are kept as repeated turns, and null ids form one conversation.
    Texts are never truncated. Other columns are ignored, and empty input returns an empty result. The default
    template can represent every turn; with a custom template, a turn that cannot be represented fails the job.
    """
    source_df = turns_df.select(
        "conv_id",
        "turn",
        *(coalesce(name, lit("")).alias(name) for name in ("role", "text")),
    )
    render_error = raise_error(
        concat_ws(
            " ", lit("the template cannot express a turn of conversation"), "conv_id"
        )
    )

    def render_turn(turn: Column) -> Column:
        rendered = coalesce(template.render(turn["role"], turn["text"]), render_error)
        return struct(
            rendered.alias("as_text"),
            turn["role"].isin(*trained_roles).alias("trained"),
        )

    sorted_turns = sort_array(collect_list(struct("turn", "role", "text")))
    parts_df = source_df.groupBy(
        "conv_id", floor(col("turn") / turns_per_part).alias("part")
    ).agg(sorted_turns.alias("turns"))
    parts_df = parts_df.withColumn("turns", transform("turns", render_turn))
    texts = transform(
        "turns.as_text",
        lambda turn: concat(turn["head"], turn["body"], lit(template.closing)),
    )
    spans = _compute_loss_spans(col("turns"), len(template.closing))
    return parts_df.select(
        "conv_id",
        "part",
        array_join(texts, "").alias("formatted"),
        spans.alias("loss_spans"),
    )


def compute_conversation_digests(
    formatted_df: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Parse the output of ``format_conversations`` and compute counts and SHA-256 digests per conversation.

    ``turns_sha256`` covers each turn's role and text, each followed by a newline. ``loss_sha256`` covers the
    unescaped text in the loss spans. The digests cannot be computed part by part, so this audit holds one full
    conversation in memory at a time.
    """
    loss_texts = transform(
        "loss_spans",
        lambda span: substr("formatted", span["start"] + 1, span["length"]),
    )
    parsed_df = formatted_df.select(
        "conv_id",
        "part",
        template.parse(col("formatted")).alias("turns"),
        array_join(transform(loss_texts, template.unescape), "").alias("loss"),
        F.length("formatted").alias("chars"),
    )
    lines = transform(
        "turns", lambda turn: concat_ws("\n", turn["role"], turn["text"], lit(""))
    )
    part_struct = struct(
        col("part").isNull(), "part", array_join(lines, "").alias("lines"), "loss"
    )
    conversations_df = parsed_df.groupBy("conv_id").agg(
        F.sum(size("turns")).alias("n_turns"),
        sort_array(collect_list(part_struct)).alias("pieces"),
        F.sum("chars").alias("formatted_chars"),
    )
    loss_text = array_join("pieces.loss", "")
    return conversations_df.select(
        "conv_id",
        "n_turns",
        sha2(array_join("pieces.lines", ""), 256).alias("turns_sha256"),
        F.length(loss_text).cast("long").alias("loss_chars"),
        sha2(loss_text, 256).alias("loss_sha256"),
        "formatted_chars",
    )


def _escape_regex(text: str) -> str:
    """Escape text so it matches literally in a regular expression, including inside a character class."""
    return "".join(rf"\x{{{ord(character):x}}}" for character in text)


def _bind_once(value: Column, func) -> Column:
    """Apply ``func`` to ``value``, evaluating ``value`` only once no matter how often ``func`` references it."""
    return get(transform(array(value), func), 0)


def _build_escape_variants(content: Column, delimiters: Sequence[str]) -> list[Column]:
    """Return the content unchanged, with delimiters escaped, and with backslashes and then delimiters escaped."""
    delimiter_pattern = "|".join(
        f"{_escape_regex(delim[0])}(?={_escape_regex(delim[1:])})"
        for delim in delimiters
        if len(delim) > 1
    )
    backslash_escaped = replace(content, lit("\\"), lit("\\\\"))
    return [
        content,
        *(
            regexp_replace(text, delimiter_pattern, r"$0\\")
            for text in (content, backslash_escaped)
        ),
    ]


def _compute_loss_spans(turns: Column, closing_length: int) -> Column:
    def accumulate_spans(acc: Column, turn: Column) -> Column:
        start = acc["end"] + F.length(turn["as_text"]["head"])
        length = F.length(turn["as_text"]["body"])
        extended = array_append(
            acc["spans"], struct(start.alias("start"), length.alias("length"))
        )
        spans = when(turn["trained"], extended).otherwise(acc["spans"])
        return struct(
            (start + length + closing_length).alias("end"), spans.alias("spans")
        )

    initial = struct(lit(0), array()).cast(
        "struct<end: int, spans: array<struct<start: int, length: int>>>"
    )
    return aggregate(turns, initial, accumulate_spans)["spans"]
