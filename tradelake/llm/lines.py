"""Corpus-wide removal of exact and near-duplicate lines, using only DataFrame functions.

MinHash signatures are computed over character shingles, and lines that match on an LSH band become candidates.
Candidate pairs are linked if their exact Jaccard similarity meets the threshold. Union-find then builds the
connected components, and the first line of each component is kept.

Lines are identified by a 64-bit hash, so exact duplicates collapse into one node. A parity bitmap of each
candidate's shingles gives an upper bound on similarity, which prunes most dissimilar pairs before the set
operations without introducing false negatives.
"""

import random
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_except,
    array_intersect,
    array_join,
    array_size,
    bit_xor,
    btrim,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    encode,
    exists,
    explode,
    expr,
    get,
    greatest,
    inline,
    least,
    length,
    lit,
    pmod,
    posexplode,
    sequence,
    size,
    split,
    struct,
    substring,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from tradelake.llm.storage import MaterializedFrame, materialize, workspace
from tradelake.llm.unionfind import UnionFind
from tradelake.operators.rows import deduplicate_by_key

_WHITESPACE_CHARS = " \t\r\x0b\x0c"
# UTF-32 is fixed-width, so character offsets are known. A UTF-8 substring would rescan from the start of the line.
_CHARACTER_BYTES = 4
# Hash several shingles per exploded row to amortize the aggregation cost.
_SIGNATURE_RUN, _BITMAP_RUN = 32, 16
_BITMAP_WORDS = 32


@dataclass(frozen=True)
class LineSimilarityConfig:
    """Similarity threshold and MinHash LSH settings for line deduplication.

    The default bands give a candidate recall of 99.7% at similarity 0.8 and 99.997% at 0.9. Lines shorter than a
    shingle match only exact duplicates, and lines shorter than ``min_chars`` are always kept. Buckets with more
    than ``bucket_slice`` lines are split across tasks.
    """

    threshold: float = 0.8
    shingle_chars: int = 9
    bands: int = 8
    band_rows: int = 3
    min_chars: int = 1
    bucket_slice: int = 512
    seed: int = 0

    def __post_init__(self):
        sizes = (
            self.shingle_chars,
            self.bands,
            self.band_rows,
            self.min_chars,
            self.bucket_slice,
        )
        if not 0 < self.threshold <= 1 or min(sizes) < 1:
            raise ValueError("the threshold must be in (0, 1] and all sizes positive")

    def recall(self, similarity: float) -> float:
        """Return the probability that two lines with the given similarity become a candidate pair."""
        return 1 - (1 - similarity**self.band_rows) ** self.bands


def find_duplicate_lines(
    documents: DataFrame, config: LineSimilarityConfig = LineSimilarityConfig()
) -> DataFrame:
    """Return each duplicate line (``doc_id``, ``line_no``) and its retained line (``kept_doc_id``, ``kept_line_no``).

    Lines are split on line feeds, numbered from 0 and trimmed before comparison. Each connected component keeps
    the line with the lowest (``doc_id``, ``line_no``). Duplicates within a single document are included.
    """
    with workspace(documents.sparkSession) as work_dir:
        occurrences = _explode_lines(documents)
        lines = materialize(_assign_lsh_buckets(occurrences, config), work_dir).rows
        members = _find_candidate_members(lines, config, work_dir)
        candidates = materialize(
            _find_candidate_occurrences(occurrences, lines, members.rows, work_dir),
            work_dir,
        ).rows
        union_find = UnionFind(work_dir)
        if members.count:
            texts = deduplicate_by_key(
                candidates.select("line", "text").dropna(), ["line"]
            )
            profiles = materialize(
                _build_shingle_profiles(texts, config.shingle_chars), work_dir
            )
            _build_connected_components(
                union_find, members.rows, profiles, config, work_dir
            )
        clustered = union_find.find(candidates.drop("text"), "line", "root")
        position = struct("doc_id", "line_no")
        components = clustered.groupBy("root").agg(
            F.min(position).alias("kept"), count("*").alias("count")
        )
        retained = materialize(
            components.filter(col("count") > 1).drop("count"), work_dir
        )
        duplicates = clustered.join(retained.join_side, "root").filter(
            position != col("kept")
        )
        retained_columns = (
            col(f"kept.{name}").alias(f"kept_{name}") for name in ("doc_id", "line_no")
        )
        return materialize(
            duplicates.select("doc_id", "line_no", *retained_columns)
        ).rows


def drop_duplicate_lines(
    documents: DataFrame,
    config: LineSimilarityConfig = LineSimilarityConfig(),
    count_column: str | None = None,
) -> DataFrame:
    """Remove duplicate lines from ``documents`` (``doc_id``, ``text``), optionally counting them in ``count_column``.

    All rows are preserved, with empty text if every line is removed, and other columns pass through regardless of
    name. Blank lines, null or empty texts and rows with a null id are unchanged. Lines and texts are never
    truncated. Rows that share an id are treated as copies of one document and all get the same text. Empty input
    returns an empty result. See ``find_duplicate_lines`` for the matching rules.
    """
    duplicates = (
        find_duplicate_lines(documents, config)
        .groupBy("doc_id")
        .agg(collect_set("line_no").alias("gone"))
    )
    df = documents.select("doc_id", struct("*").alias("row")).join(
        materialize(duplicates).join_side, "doc_id", "left"
    )
    df = df.withColumn("lines", when(col("gone").isNotNull(), _split_lines("row.text")))
    retained_line_nos = array_except(sequence(lit(0), size("lines") - 1), "gone")
    deduplicated_text = array_join(
        transform(retained_line_nos, lambda line_no: get("lines", line_no)), "\n"
    )
    row = col("row").withField(
        "text", when(col("gone").isNull(), col("row.text")).otherwise(deduplicated_text)
    )
    if count_column:
        row = row.withField(
            count_column, coalesce(array_size("gone"), lit(0)).cast("long")
        )
    return df.select(inline(array(row)))


def _split_lines(text: str) -> Column:
    return split(text, "\n")


def _explode_lines(documents: DataFrame) -> DataFrame:
    """Return one row per line with ``doc_id``, ``line_no``, the trimmed ``text`` and its hash, ``line``."""
    raw = col("raw")
    needs_trim = reduce(
        or_, (raw.startswith(char) | raw.endswith(char) for char in _WHITESPACE_CHARS)
    )
    text = when(needs_trim, btrim(raw, lit(_WHITESPACE_CHARS))).otherwise(raw)
    exploded = documents.select(
        "doc_id", posexplode(_split_lines("text")).alias("line_no", "raw")
    ).dropna()
    return exploded.select(
        "doc_id", "line_no", text.alias("text"), xxhash64(text).alias("line")
    )


def _encode_utf32(line: Column | str) -> Column:
    return encode(line, "UTF-32")


def _last_shingle_start(encoded: Column | str, width: int) -> Column:
    return greatest(length(encoded) - width * _CHARACTER_BYTES + 1, lit(1))


def _extract_shingle(encoded: Column | str, start: Column, width: int) -> Column:
    return substring(encoded, start, lit(width * _CHARACTER_BYTES))


def _band_column_names(config: LineSimilarityConfig) -> list[str]:
    return [f"band_{band}" for band in range(config.bands)]


def _assign_lsh_buckets(
    occurrences: DataFrame, config: LineSimilarityConfig
) -> DataFrame:
    """Return each distinct ``line`` with its occurrence count (``copies``) and one LSH bucket per band."""
    width = config.shingle_chars
    last_start = _last_shingle_start("characters", width)
    chunks = (
        occurrences.filter(substring("text", config.min_chars, 1) != "")
        .select("line", _encode_utf32("text").alias("characters"))
        .withColumn("last", last_start)
        .withColumn(
            "start",
            explode(
                sequence(lit(1), last_start, lit(_SIGNATURE_RUN * _CHARACTER_BYTES))
            ),
        )
    )
    starts = (
        least(col("start") + step * _CHARACTER_BYTES, "last")
        for step in range(_SIGNATURE_RUN)
    )
    hashes = {
        f"hash_{step}": F.hash(_extract_shingle("characters", start, width))
        for step, start in enumerate(starts)
    }
    rng = random.Random(config.seed)

    def min_hash() -> Column:
        mask = rng.randrange(-(1 << 31), 1 << 31)
        return F.min(
            expr("least(" + ", ".join(f"{name} ^ {mask}" for name in hashes) + ")")
        )

    buckets = [
        xxhash64(lit(band), *(min_hash() for _ in range(config.band_rows))).alias(name)
        for band, name in enumerate(_band_column_names(config))
    ]
    return (
        chunks.withColumns(hashes)
        .groupBy("line")
        .agg(count_if(col("start") == 1).alias("copies"), *buckets)
    )


def _find_candidate_members(
    lines: DataFrame, config: LineSimilarityConfig, work_dir: str
) -> MaterializedFrame:
    """Return ``bucket``, ``line`` and ``copies`` for the members of buckets with more than one distinct line."""
    entries = lines.select(
        "line", "copies", explode(array(*_band_column_names(config))).alias("bucket")
    )
    shared_buckets = materialize(
        entries.groupBy("bucket").count().filter(col("count") > 1).select("bucket"),
        work_dir,
    )
    return materialize(entries.join(shared_buckets.join_side, "bucket"), work_dir)


def _find_candidate_occurrences(
    occurrences: DataFrame, lines: DataFrame, members: DataFrame, work_dir: str
) -> DataFrame:
    """Return the occurrences of exact duplicates and LSH candidates. ``text`` is set only for LSH candidates."""
    exact_duplicates = lines.filter(col("copies") > 1).select(
        "line", lit(False).alias("candidate")
    )
    flagged = exact_duplicates.union(members.select("line", lit(True)))
    line_flags = flagged.groupBy("line").agg(F.max("candidate").alias("candidate"))
    matched = occurrences.join(materialize(line_flags, work_dir).join_side, "line")
    return matched.select(
        "doc_id", "line_no", "line", when(col("candidate"), col("text")).alias("text")
    )


def _build_connected_components(
    union_find: UnionFind,
    members: DataFrame,
    profiles: MaterializedFrame,
    config: LineSimilarityConfig,
    work_dir: str,
) -> None:
    """Build the same components as verifying all candidate pairs, without generating every pair.

    Each line is first compared with its bucket's pivot (the most frequent line), which merges a cluster of
    near-duplicates in linear time. Only pairs that still span different components need to be verified afterwards.
    """
    pivots = members.groupBy("bucket").agg(
        F.max(struct("copies", "line"))["line"].alias("other_line")
    )
    non_pivots = members.join(materialize(pivots, work_dir).join_side, "bucket").filter(
        col("line") != col("other_line")
    )
    pivot_pairs = (
        non_pivots.select("line", "other_line")
        .distinct()
        .join(profiles.join_side, "line")
    )
    pivot_pairs = pivot_pairs.join(
        _add_other_prefix(profiles.join_side), "other_line"
    ).filter(_passes_bitmap_filter(config))
    union_find.union(_verify_pairs(pivot_pairs, config))
    remaining = union_find.find(non_pivots.select("bucket", "line"), "line", "root")
    union_find.union(
        _verify_pairs(
            _find_cross_component_pairs(remaining, profiles, config, work_dir), config
        )
    )


def _build_shingle_profiles(texts: DataFrame, width: int) -> DataFrame:
    """Return each line's ``text``, distinct ``shingles`` count and parity bitmap (each shingle toggles one bit)."""
    shingle_sets = texts.select(
        "line", array_distinct(_hash_shingles("text", width)).alias("hashes")
    )
    chunks = shingle_sets.withColumn(
        "start", explode(sequence(lit(0), size("hashes") - 1, lit(_BITMAP_RUN)))
    )
    bit_columns = {}
    for step in range(_BITMAP_RUN):
        # One-hot encode the word index of each hash so that the aggregates are branch-free.
        shingle = f"get(hashes, start + {step})"
        bit_columns[f"word_{step}"] = expr(
            f"nvl(shiftleft(1L, int(shiftright({shingle}, 6) & {_BITMAP_WORDS - 1})), 0)"
        )
        bit_columns[f"bit_{step}"] = expr(f"nvl(int({shingle} & 63), 0)")

    def build_bitmap_word(word: int) -> Column:
        terms = (
            f"shiftleft(shiftright(word_{step}, {word}) & 1L, bit_{step})"
            for step in range(_BITMAP_RUN)
        )
        return bit_xor(expr(" ^ ".join(terms))).alias(f"bits_{word}")

    shingle_count = F.max(size("hashes")).alias("shingles")
    return texts.join(
        chunks.withColumns(bit_columns)
        .groupBy("line")
        .agg(shingle_count, *map(build_bitmap_word, range(_BITMAP_WORDS))),
        "line",
    )


def _add_other_prefix(df: DataFrame, *join_keys: str) -> DataFrame:
    return df.toDF(
        *(name if name in join_keys else f"other_{name}" for name in df.columns)
    )


def _passes_bitmap_filter(config: LineSimilarityConfig) -> Column:
    """Check if a pair can meet the threshold. Shared shingles cancel, so each differing bit implies an unshared one."""
    hamming_distance = expr(
        " + ".join(
            f"bit_count(bits_{word} ^ other_bits_{word})"
            for word in range(_BITMAP_WORDS)
        )
    )
    max_unshared_ratio = (1 - config.threshold) / (1 + config.threshold)
    return zeroifnull(hamming_distance) <= ceil(
        max_unshared_ratio * (col("shingles") + col("other_shingles"))
    )


def _find_cross_component_pairs(
    members: DataFrame,
    profiles: MaterializedFrame,
    config: LineSimilarityConfig,
    work_dir: str,
) -> DataFrame:
    """Return unique same-bucket pairs that span two components, without self-joining a bucket's largest component."""
    component_sizes = members.groupBy("bucket", "root").count()
    bucket_stats = component_sizes.groupBy("bucket").agg(
        count("*").alias("parts"),
        F.max(struct("count", "root"))["root"].alias("largest"),
        ceil(F.sum("count") / config.bucket_slice).alias("slices"),
    )
    buckets_by_line = (
        members.join(
            materialize(bucket_stats.filter(col("parts") > 1), work_dir).join_side,
            "bucket",
        )
        .groupBy("line", "root")
        .agg(collect_list(struct("bucket", "largest", "slices")).alias("open"))
    )
    earlier_buckets = F.filter("open.bucket", lambda bucket: bucket < col("bucket"))
    unresolved = (
        buckets_by_line.join(profiles.join_side, "line")
        .select("*", inline("open"))
        .withColumn("open", earlier_buckets)
    )
    all_slices = explode(sequence(lit(0), col("slices") - 1))
    join_keys = ["bucket", "slice"]
    left = unresolved.filter(col("root") != col("largest")).withColumn(
        "slice", all_slices
    )
    right = _add_other_prefix(
        unresolved.withColumn("slice", pmod("line", "slices")), *join_keys
    )
    is_canonical_order = (col("other_root") == col("largest")) | (
        col("other_root") < col("root")
    )
    # Use a lambda instead of arrays_overlap so codegen does not emit a single method too large for the JVM to compile.
    shares_earlier_bucket = exists(
        "open", lambda bucket: array_contains("other_open", bucket)
    )
    pairs = left.repartition(*join_keys).join(right.repartition(*join_keys), join_keys)
    return pairs.filter(
        is_canonical_order & _passes_bitmap_filter(config) & ~shares_earlier_bucket
    )


def _verify_pairs(pairs: DataFrame, config: LineSimilarityConfig) -> DataFrame:
    """Return the (``line``, ``other_line``) pairs whose exact Jaccard similarity meets the threshold."""
    shingle_sets = (
        _hash_shingles(name, config.shingle_chars) for name in ("text", "other_text")
    )
    # Wrapping in explode stops the optimizer from recomputing the shingles for each reference to the column.
    with_overlap = pairs.withColumn(
        "common", explode(array(size(array_intersect(*shingle_sets))))
    )
    jaccard = col("common") / (col("shingles") + col("other_shingles") - col("common"))
    return with_overlap.filter(jaccard >= config.threshold).select("line", "other_line")


def _hash_shingles(text: str, width: int) -> Column:
    def compute_hashes(encoded: Column) -> Column:
        starts = sequence(
            lit(1), _last_shingle_start(encoded, width), lit(_CHARACTER_BYTES)
        )
        return transform(
            starts, lambda start: xxhash64(_extract_shingle(encoded, start, width))
        )

    # Bind the bytes to a lambda argument, since a column reference would copy them for every shingle.
    return get(transform(array(_encode_utf32(text)), compute_hashes), 0)
