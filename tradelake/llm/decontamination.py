"""Detect benchmark contamination in documents, even when numbers, units or names have been substituted.

Texts are normalized to templates: lowercase words without punctuation, with numbers, units and names replaced by
typed placeholders ("slots"). Sliding windows (n-grams) of the document and item templates are joined on their
hashes. Matches at the same offset form an alignment, which counts only if it fills the item's slots consistently:
for example, "Ann" must become "Bob" throughout, not "Bob" in one place and "Eve" in another.

Names are detected by capitalization, so a copy with different casing would produce a different template. Each text
is therefore also matched without name slots and, to catch mostly numeric items, without any slots.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    bit_or,
    coalesce,
    col,
    collect_set,
    concat_ws,
    count,
    expr,
    get,
    greatest,
    inline,
    lit,
    posexplode,
    shiftright,
    shiftrightunsigned,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from tradelake.llm.batches import (
    to_list_array,
    to_numpy,
    hash_strings,
    hash_windows,
    iter_text_slices,
    tokenize,
)
from tradelake.llm.storage import MaterializedFrame, materialize, workspace

LITERAL, NUMBER, UNIT, NAME = range(4)
# A view is a normalization level: non-literal words with kind <= view are replaced with slots.
VIEWS = (LITERAL, UNIT, NAME)

# English number words.
NUMBER_WORDS = """zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen
sixteen seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety hundred thousand million
billion dozen""".split()
# Units of length, mass, volume, time, money, etc. Recognized only after a number, with an optional plural "s".
UNITS = """mm cm m km millimeter centimeter meter metre kilometer kilometre inch inches foot feet ft yard mile
mg g kg gram kilogram ounce oz pound lb ton tonne ml l liter litre gallon cup pint quart
ms sec second min minute h hr hour day week month year cent dollar euro yen rupee usd eur gbp
percent degree mph kph watt volt joule calorie kb mb gb""".split()
# Common sentence-initial words that are not treated as names even when capitalized.
SENTENCE_STARTERS = """a an the this that these those each every all some if when while after before then so but and or in on
at for of to by with from as how what which who why where is are was were do does did there it i we you find
calculate compute solve suppose given let""".split()
# Pronouns change when a name is substituted, so they are all normalized to the same token.
PRONOUNS = (
    "he she they him her them his hers their theirs himself herself themselves".split()
)

_WINDOW_SCHEMA = "hash long, view int, position long, length long, kinds array<tinyint>, words array<string>"
_FILTER_BITS_PER_WINDOW = 256
_MAX_FILTER_BITS = 29


@dataclass(frozen=True)
class MatchConfig:
    """Thresholds for detecting a leak.

    A document contains an item if consistent alignments of ``window``-word matches cover at least ``min_words`` of
    the item's words, or at least the fraction ``min_coverage`` of them. Items shorter than a window must match in
    full. Items shorter than ``min_item_words`` are indistinguishable from ordinary language and never match.
    """

    window: int = 8
    min_words: int = 13
    min_coverage: float = 0.7
    min_consistency: float = 0.9
    min_item_words: int = 5

    def __post_init__(self):
        if not 1 <= self.min_item_words <= self.window:
            raise ValueError("min_item_words must be from 1 to the window's length")


@dataclass(frozen=True)
class _TemplateBatch:
    """A batch of templates in one view. All arrays except ``offsets`` and ``words`` have one entry per word or slot."""

    view: int
    symbols: np.ndarray
    kinds: np.ndarray
    codes: np.ndarray
    offsets: np.ndarray
    words: pa.Array

    def windows(
        self, keys: pa.Array, starts: np.ndarray, hashes: np.ndarray, width: int
    ) -> pa.RecordBatch:
        """Return a row for each given window that lies within a single text and is at least half literal."""
        text_indices = np.searchsorted(self.offsets, starts, side="right") - 1
        token_indices = starts[:, None] + np.arange(width)
        is_valid = (starts + width <= self.offsets[text_indices + 1]) & (
            2 * (self.kinds[token_indices] == LITERAL).sum(1) >= width
        )
        starts = starts[is_valid]
        text_indices = text_indices[is_valid]
        token_indices = token_indices[is_valid].ravel()
        window_offsets = np.arange(len(starts) + 1) * width
        slot_values = self.words.take(
            pa.array(
                self.codes[token_indices], mask=self.kinds[token_indices] == LITERAL
            )
        )
        return pa.record_batch(
            {
                "key": keys.take(text_indices),
                "hash": hashes[starts].view(np.int64),
                "view": np.full(len(starts), self.view, np.int32),
                "position": starts - self.offsets[text_indices],
                "length": np.diff(self.offsets)[text_indices],
                "kinds": to_list_array(self.kinds[token_indices], window_offsets),
                "words": to_list_array(slot_values, window_offsets),
            }
        )


def find_leaks(
    documents_df: DataFrame,
    benchmark_df: DataFrame,
    matching: MatchConfig = MatchConfig(),
) -> DataFrame:
    """Return one row per document (``doc_id``, ``text``) and benchmark item (``item_id``, ``text``) found in it.

    ``matched_words`` and ``coverage`` measure how much of the item matched, and ``substitutions`` lists the
    ``original`` and ``replacement`` values of the slots that differ.

    Null texts, empty texts and documents with a null id never match; items with a null id are treated as one
    item. Texts are never truncated. Duplicate rows count once. Other columns are ignored, and the result is empty
    if either input is empty.
    """
    spark = documents_df.sparkSession
    with workspace(spark) as work_dir:
        items_df = benchmark_df.select("item_id", "text").distinct()
        item_windows = materialize(
            _extract_windows(
                items_df, "item_id", partial(_iter_item_windows, matching)
            ),
            work_dir,
        )
        widths = [
            row[0]
            for row in item_windows.rows.select(size("kinds")).distinct().collect()
        ]
        iter_candidates = partial(
            _iter_document_windows,
            widths,
            spark.sparkContext.broadcast(_build_bloom_filter(item_windows)),
        )
        doc_windows_df = _extract_windows(
            documents_df.select("doc_id", "text").dropna(), "doc_id", iter_candidates
        )
        candidates_df = doc_windows_df.select(
            "doc_id",
            "hash",
            "view",
            col("position").alias("at"),
            col("words").alias("fillers"),
        )
        return materialize(
            _select_leaks(
                _align_matches(
                    candidates_df.join(item_windows.join_side, ["hash", "view"])
                ),
                matching,
            )
        ).rows


def contamination_report(
    documents_df: DataFrame,
    benchmark_df: DataFrame,
    matching: MatchConfig = MatchConfig(),
) -> DataFrame:
    """Return the ``contaminated`` flag, matched item count (``n_items``) and longest leak for each document row.

    ``item_id``, ``matched_words``, ``coverage`` and ``reparameterised`` describe the longest leak, with ties broken
    by the lowest item id. Edge cases are handled as in ``find_leaks``.
    """
    has_substitutions = (size("substitutions") > 0).alias("changed")
    longest_leak = F.min(
        struct(
            -col("matched_words"),
            "item_id",
            "matched_words",
            "coverage",
            has_substitutions,
        )
    )
    leaks_by_doc = find_leaks(documents_df, benchmark_df, matching).groupBy("doc_id")
    summary_df = leaks_by_doc.agg(
        count("*").alias("n_items"), longest_leak.alias("leak")
    )
    joined_df = documents_df.select("doc_id").join(summary_df, "doc_id", "left")
    return joined_df.select(
        "doc_id",
        col("leak").isNotNull().alias("contaminated"),
        coalesce("n_items", lit(0)).alias("n_items"),
        "leak.item_id",
        coalesce("leak.matched_words", lit(0)).alias("matched_words"),
        coalesce("leak.coverage", lit(0.0)).alias("coverage"),
        coalesce("leak.changed", lit(False)).alias("reparameterised"),
    )


def drop_contaminated(
    documents_df: DataFrame,
    benchmark_df: DataFrame,
    matching: MatchConfig = MatchConfig(),
) -> DataFrame:
    """Drop the documents flagged by ``find_leaks``, preserving all columns."""
    contaminated_df = materialize(
        find_leaks(documents_df, benchmark_df, matching).select("doc_id").distinct()
    ).join_side
    return documents_df.join(
        contaminated_df,
        documents_df["doc_id"] == contaminated_df["doc_id"],
        "left_anti",
    )


def _build_templates(texts: list[str]) -> Iterator[_TemplateBatch]:
    """Yield a template batch for each view. Multi-word names and spelled-out numbers collapse into a single slot."""
    tokens = tokenize(texts, symbols=False, joiners=".,/:", split_digits=True)
    codes = tokens.codes
    words = pc.utf8_lower(tokens.vocabulary)

    def is_in(values: list[str]) -> np.ndarray:
        return to_numpy(pc.is_in(words, pa.array(values)))

    is_number_word = is_in(NUMBER_WORDS)
    is_pronoun = is_in(PRONOUNS)
    is_number = is_number_word | to_numpy(
        pc.utf8_is_digit(pc.utf8_slice_codeunits(words, 0, 1))
    )
    is_name = (
        to_numpy(pc.utf8_is_title(tokens.vocabulary))
        & ~is_in(SENTENCE_STARTERS)
        & ~is_pronoun
    )
    kinds = np.select([is_number, is_name], [NUMBER, NAME], LITERAL).astype(np.int8)[
        codes
    ]
    prev_kinds = np.append(np.int8(LITERAL), kinds)
    prev_kinds[tokens.offsets] = LITERAL
    kinds[
        is_in([*UNITS, *(f"{unit}s" for unit in UNITS)])[codes]
        & (prev_kinds[:-1] == NUMBER)
    ] = UNIT
    is_continuation = (kinds == prev_kinds[:-1]) & (
        (kinds == NAME) | is_number_word[codes]
    )
    word_hashes = np.where(is_pronoun, np.uint64(0), hash_strings(words))[codes]
    for view in VIEWS:
        slots = np.where(kinds <= view, kinds, np.int8(LITERAL))
        indices = np.flatnonzero(~is_continuation | (slots == LITERAL))
        symbols = np.where(slots == LITERAL, word_hashes, slots.astype(np.uint64))[
            indices
        ]
        yield _TemplateBatch(
            view,
            symbols,
            slots[indices],
            codes[indices],
            np.searchsorted(indices, tokens.offsets),
            words,
        )


def _extract_windows(df: DataFrame, key_col: str, iter_windows) -> DataFrame:
    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice, texts in iter_text_slices(batch["text"]):
                for templates in _build_templates(texts):
                    yield from iter_windows(batch[key_col][row_slice], templates)

    schema = f"key {df.schema[key_col].dataType.simpleString()}, {_WINDOW_SCHEMA}"
    return df.mapInArrow(process_batches, schema).withColumnRenamed("key", key_col)


def _iter_item_windows(
    matching: MatchConfig, keys: pa.Array, templates: _TemplateBatch
) -> Iterator[pa.RecordBatch]:
    lengths = np.diff(templates.offsets)
    widths = np.repeat(np.minimum(lengths, matching.window), lengths)
    for width in range(matching.min_item_words, matching.window + 1):
        hashes = hash_windows(templates.symbols, width)
        yield templates.windows(
            keys, np.flatnonzero(widths[: len(hashes)] == width), hashes, width
        )


def _iter_document_windows(
    widths: list[int], bit_filter: Broadcast, keys: pa.Array, templates: _TemplateBatch
) -> Iterator[pa.RecordBatch]:
    shift, bitmap = bit_filter.value
    for width in widths:
        hashes = hash_windows(templates.symbols, width)
        bit_indices = (hashes >> np.uint64(shift)).view(np.int64)
        starts = np.flatnonzero(
            bitmap[bit_indices >> 3] >> (bit_indices & 7).astype(np.uint8) & 1
        )
        yield templates.windows(keys, starts, hashes, width)


def _build_bloom_filter(item_windows: MaterializedFrame) -> tuple[int, np.ndarray]:
    """Build a single-hash Bloom filter of at most 64 MB, indexed by the leading bits of each item window's hash.

    The filter prunes nearly all non-matching windows before the join and has no false negatives.
    """
    prefix_bits = min(
        (_FILTER_BITS_PER_WINDOW * (item_windows.count + 1)).bit_length(),
        _MAX_FILTER_BITS,
    )
    bit_indices_df = item_windows.rows.select(
        shiftrightunsigned("hash", 64 - prefix_bits).alias("place")
    )
    bitmasks_df = bit_indices_df.groupBy(shiftright("place", 6)).agg(
        bit_or(expr("shiftleft(1L, int(place % 64))"))
    )
    indices, bitmasks = bitmasks_df.toArrow().columns
    bitmap = np.zeros(1 << prefix_bits - 6, "<i8")
    bitmap[to_numpy(indices)] = to_numpy(bitmasks)
    return 64 - prefix_bits, bitmap.view(np.uint8)


def _align_matches(matches_df: DataFrame) -> DataFrame:
    """Group matches by document, item, view and offset, collecting at most one entry in ``cells`` per item word."""
    cell = struct(
        (col("position") + col("step")).alias("position"),
        "kind",
        get("words", "step").alias("original"),
        get("fillers", "step").alias("replacement"),
    )
    return (
        matches_df.select("*", posexplode("kinds").alias("step", "kind"))
        .groupBy("doc_id", "item_id", "view", "length", col("at") - col("position"))
        .agg(collect_set(cell).alias("cells"))
    )


def _score_consistency(cells: Column) -> Column:
    """Return 1 minus the number of conflicts per slot.

    A conflict is an additional replacement for the same value, or two names mapped to the same replacement.
    """
    slots = F.filter(cells, lambda cell: cell["kind"] != LITERAL)
    name_slots = F.filter(cells, lambda cell: cell["kind"] == NAME)

    def count_distinct(array_col: Column, *fields: str) -> Column:
        return size(
            array_distinct(
                transform(
                    array_col, lambda cell: concat_ws(" ", *(cell[f] for f in fields))
                )
            )
        )

    one_to_many = count_distinct(
        slots, "kind", "original", "replacement"
    ) - count_distinct(slots, "kind", "original")
    many_to_one = count_distinct(
        name_slots, "original", "replacement"
    ) - count_distinct(name_slots, "replacement")
    return 1 - (one_to_many + many_to_one) / greatest(size(slots), lit(1))


def _select_leaks(alignments_df: DataFrame, matching: MatchConfig) -> DataFrame:
    consistent_df = alignments_df.filter(
        _score_consistency(col("cells")) >= matching.min_consistency
    )
    substitution = when(
        col("original") != col("replacement"), struct("original", "replacement")
    )
    leaks_by_view_df = (
        consistent_df.select("doc_id", "item_id", "view", "length", inline("cells"))
        .groupBy("doc_id", "item_id", "view", "length")
        .agg(
            size(collect_set("position")).cast("long").alias("matched_words"),
            sort_array(collect_set(substitution)).alias("substitutions"),
        )
        .withColumn("coverage", col("matched_words") / col("length"))
        .filter(
            (col("matched_words") >= matching.min_words)
            | (col("coverage") >= matching.min_coverage)
        )
    )
    best_match = F.max(struct("coverage", "matched_words", "substitutions")).alias(
        "best"
    )
    return (
        leaks_by_view_df.groupBy("doc_id", "item_id")
        .agg(best_match)
        .select("doc_id", "item_id", "best.*")
    )
