"""Language identification for web pages, combining text, HTML and URL signals.

    P(language | page)  is proportional to  P(text | language) * P(declared | language) * P(language | host)

The text likelihood comes from a character n-gram model. The other two factors are estimated by aggregating the
text-only posteriors of all pages. Priors are smoothed hierarchically: host towards registered domain, domain towards
public suffix, and suffix towards the corpus distribution and the language of the suffix's country. Each level
excludes the counts of the level below, down to the page itself, to avoid double counting.
"""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_min,
    array_position,
    array_repeat,
    coalesce,
    col,
    element_at,
    exp,
    get,
    greatest,
    lit,
    log,
    row_number,
    size,
    substring_index,
    when,
    zip_with,
)

from tradelake.llm import web
from tradelake.llm.batches import (
    IDEOGRAPH,
    LETTER,
    to_numpy,
    classify_code_points,
    to_code_points,
    hash_windows,
    matrix_to_lists,
    sizes_to_offsets,
    apply_text_udf,
    offsets_to_parent_indices,
    iter_text_slices,
)
from tradelake.llm.samples import draw
from tradelake.llm.storage import materialize

UNDETERMINED = "und"
NGRAM_ORDERS = (1, 2, 3)
NGRAM_BITS = 16

# Primary language for selected country-code TLDs.
SUFFIX_LANGUAGES = {
    "uk": "en",
    "us": "en",
    "au": "en",
    "nz": "en",
    "ie": "en",
    "de": "de",
    "at": "de",
    "fr": "fr",
    "es": "es",
    "mx": "es",
    "ar": "es",
    "cl": "es",
    "pe": "es",
    "pt": "pt",
    "br": "pt",
    "it": "it",
    "nl": "nl",
    "pl": "pl",
    "se": "sv",
    "tr": "tr",
    "ru": "ru",
    "jp": "ja",
    "kr": "ko",
    "cn": "zh",
}

_URL_HIERARCHY_LEVELS = (
    ("suffix",),
    ("suffix", "domain"),
    ("suffix", "domain", "site"),
)
_BACKGROUND_SHARE = 0.05


@dataclass(frozen=True)
class LanguageModel:
    """Character n-gram model: sorted ``languages`` and per-language log-probabilities of the hashed n-grams."""

    languages: tuple[str, ...]
    log_chances: np.ndarray


@dataclass(frozen=True)
class PriorConfig:
    """Hyperparameters for the priors.

    ``strength`` is the weight of a prior, as a pseudo-count of pages. ``honest_markup`` is the prior probability that
    a declared language is correct. ``native_pages`` is the assumed fraction of a country's pages in its main language.
    """

    strength: float = 5.0
    honest_markup: float = 0.8
    native_pages: float = 0.7


def fit_languages(
    documents: DataFrame, examples_per_language: int = 2_000
) -> LanguageModel:
    """Fit an n-gram model on up to ``examples_per_language`` documents (``doc_id``, ``text``, ``lang``) per language.

    Rows with a null in any of these columns are skipped. Model size depends only on the number of languages.
    """
    labelled = documents.select("doc_id", "lang").dropna()
    sample_rates = labelled.groupBy("lang").agg(
        ((2 * examples_per_language + 50) / F.count("*")).alias("rate")
    )
    sampled = (
        labelled.join(materialize(sample_rates).join_side, "lang")
        .filter(draw("doc_id") < col("rate"))
        .distinct()
    )
    rank = row_number().over(
        Window.partitionBy("lang").orderBy(draw("doc_id"), "doc_id")
    )
    selected = materialize(
        sampled.withColumn("place", rank).filter(col("place") <= examples_per_language)
    )
    examples = documents.select("doc_id", "lang", "text").join(
        selected.join_side, ["doc_id", "lang"], "left_semi"
    )
    partial_counts = examples.mapInArrow(
        _count_ngrams, "lang string, ngram long, uses long"
    )
    totals = (
        partial_counts.groupBy("lang", "ngram")
        .agg(F.sum("uses").alias("uses"))
        .toArrow()
    )
    languages, language_indices = np.unique(
        to_numpy(totals["lang"]), return_inverse=True
    )
    if not len(languages):
        return LanguageModel((UNDETERMINED,), np.zeros((1, 1 << NGRAM_BITS)))
    counts = np.zeros((len(languages), 1 << NGRAM_BITS))
    counts[language_indices, to_numpy(totals["ngram"])] = to_numpy(totals["uses"])
    probs = counts / counts.sum(axis=1, keepdims=True)
    # Smooth towards the mean of all languages so that an unseen n-gram does not favour any of them.
    background = probs.mean(axis=0) + 1e-9
    return LanguageModel(
        tuple(languages),
        np.log((1 - _BACKGROUND_SHARE) * probs + _BACKGROUND_SHARE * background),
    )


def identify_languages(
    pages: DataFrame,
    model: LanguageModel,
    config: PriorConfig = PriorConfig(),
    suffix_languages: Mapping[str, str] = SUFFIX_LANGUAGES,
    public_suffixes: Sequence[str] = (),
) -> DataFrame:
    """Return ``page_id``, ``language`` and ``confidence`` for each row of ``pages`` (``page_id``, ``url``, ``html``).

    ``text_language``, ``declared_language`` and ``prior_language`` hold the prediction from each individual signal.

    A page with null or empty HTML has no text language and is classified by its URL. Pages without a URL share a
    single host group. The result is ``und`` if there is no signal or the model has no languages. Pages are never
    truncated. Ties resolve to the first language in sorted order. Duplicate rows and rows with a null id are
    processed normally. Other columns are ignored, and empty input returns an empty result.
    """
    languages = model.languages
    signals = materialize(_extract_language_signals(pages, model, public_suffixes)).rows
    text_posteriors = signals.withColumn(
        "own",
        when(col("has_text"), _softmax("text")).otherwise(_zero_vector(languages)),
    )
    group_counts = materialize(
        _sum_vectors_by_key(
            text_posteriors, [*_URL_HIERARCHY_LEVELS[-1], "claim"], "own", languages
        )
    ).rows
    declared_counts = {
        row.claim: np.array(row.counts)
        for row in _sum_vectors_by_key(
            group_counts, ["claim"], "counts", languages
        ).collect()
    }
    df = text_posteriors.withColumn(
        "above", lit(sum(declared_counts.values(), np.zeros(len(languages))).tolist())
    )
    df = df.withColumn("prior", lit([1 / len(languages)] * len(languages)))
    for keys in _URL_HIERARCHY_LEVELS:
        df = df.join(
            materialize(
                _sum_vectors_by_key(group_counts, keys, "counts", languages)
            ).join_side,
            list(keys),
        )
        df = df.withColumn(
            "prior", _posterior_mean("prior", "above", "counts", config.strength)
        )
        if keys == _URL_HIERARCHY_LEVELS[0]:
            df = df.withColumn(
                "prior", _adjust_prior_by_country(languages, suffix_languages, config)
            )
        df = df.drop("above").withColumnRenamed("counts", "above")
    df = df.withColumn(
        "prior", _posterior_mean("prior", "above", "own", config.strength)
    )
    context_scores = zip_with(
        "prior",
        _declaration_likelihoods(declared_counts, len(languages), config),
        lambda a, b: log(a * b),
    )
    scored = df.withColumn(
        "fused", zip_with("text", context_scores, lambda a, b: a + b)
    )
    has_signal = col("has_text") | (col("claim") > 0) | (col("site") != "")
    has_signal &= lit(languages != (UNDETERMINED,))
    return scored.select(
        "page_id",
        when(has_signal, _most_likely_language("fused", languages))
        .otherwise(UNDETERMINED)
        .alias("language"),
        when(has_signal, F.round(array_max(_softmax("fused")), 9))
        .otherwise(0.0)
        .alias("confidence"),
        when(col("has_text"), _most_likely_language("text", languages)).alias(
            "text_language"
        ),
        col("declared").alias("declared_language"),
        _most_likely_language("prior", languages).alias("prior_language"),
    )


def _hash_ngrams(texts: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield (text indices, hashes) per n-gram order, after normalizing to lowercase letters and single spaces."""
    padded = [f"{text.lower()} " for text in texts]
    code_points = to_code_points("".join(padded))
    char_classes = classify_code_points(code_points)
    is_letter = (char_classes == LETTER) | (char_classes == IDEOGRAPH)
    keep_indices = np.flatnonzero(is_letter | np.roll(is_letter, 1))
    characters = np.where(is_letter, code_points, ord(" "))[keep_indices].astype(
        np.uint64
    )
    text_indices = offsets_to_parent_indices(
        np.searchsorted(keep_indices, sizes_to_offsets([len(text) for text in padded]))
    )
    for order in NGRAM_ORDERS:
        hashes = hash_windows(characters, order) >> np.uint64(64 - NGRAM_BITS)
        within_text = text_indices[: len(hashes)] == text_indices[order - 1 :]
        yield text_indices[: len(hashes)][within_text], hashes.view(np.int64)[
            within_text
        ]


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        encoded_langs = batch["lang"].dictionary_encode()
        counts = np.zeros(len(encoded_langs.dictionary) << NGRAM_BITS, np.int64)
        for row_slice, texts in iter_text_slices(batch["text"]):
            lang_offsets = (
                to_numpy(encoded_langs.indices[row_slice]).astype(np.int64)
                << NGRAM_BITS
            )
            for text_indices, ngrams in _hash_ngrams(texts):
                counts += np.bincount(
                    lang_offsets[text_indices] + ngrams, minlength=len(counts)
                )
        nonzero = np.flatnonzero(counts)
        language_indices, ngrams = np.divmod(nonzero, 1 << NGRAM_BITS)
        yield pa.record_batch(
            {
                "lang": encoded_langs.dictionary.take(language_indices),
                "ngram": ngrams,
                "uses": counts[nonzero],
            }
        )


def _compute_log_likelihoods(log_chances: Broadcast, texts: list[str]) -> pa.Array:
    """Return each text's per-language log-likelihoods, divided by the number of n-grams covering each character."""
    log_likelihoods = np.zeros((len(texts), len(log_chances.value)))
    for text_indices, ngrams in _hash_ngrams(texts):
        for language_index, log_probs in enumerate(log_chances.value):
            log_likelihoods[:, language_index] += np.bincount(
                text_indices, log_probs[ngrams], len(texts)
            )
    return matrix_to_lists(log_likelihoods / sum(NGRAM_ORDERS))


def _extract_language_signals(
    pages: DataFrame, model: LanguageModel, public_suffixes: Sequence[str]
) -> DataFrame:
    """Extract per-page signals. ``claim`` is the declared language's 1-based index, or 0 if it is not in the model."""
    score_texts = partial(
        _compute_log_likelihoods,
        pages.sparkSession.sparkContext.broadcast(model.log_chances),
    )
    parsed = pages.select(
        "page_id",
        web.normalize_host(web.extract_host("url")).alias("site"),
        web.declared_language("html").alias("declared"),
        apply_text_udf(
            score_texts, "array<double>", web.extract_visible_text("html")
        ).alias("text"),
    )
    declared_index = array_position(lit(list(model.languages)), col("declared"))
    return parsed.withColumns(
        {
            "domain": web.extract_registered_domain("site", public_suffixes),
            "suffix": web.extract_public_suffix("site", public_suffixes),
            "claim": coalesce(declared_index, lit(0)).cast("int"),
            "has_text": array_min("text") < 0,
        }
    )


def _zero_vector(languages: Sequence[str]) -> Column:
    return lit([0.0] * len(languages))


def _sum_vectors_by_key(
    df: DataFrame, keys: Sequence[str], vector_column: str, languages: Sequence[str]
) -> DataFrame:
    sums = (F.sum(get(vector_column, index)) for index in range(len(languages)))
    return df.groupBy(*keys).agg(array(*sums).alias("counts"))


def _array_sum(vector: Column) -> Column:
    return aggregate(vector, lit(0.0), lambda total, value: total + value)


def _apply_scalar_op(vector: Column, operation, scalar: Column) -> Column:
    """Apply ``operation(element, scalar)`` element-wise, evaluating ``scalar`` only once."""
    return zip_with(vector, array_repeat(scalar, size(vector)), operation)


def _softmax(log_weights: str) -> Column:
    weights = _apply_scalar_op(
        col(log_weights),
        lambda value, max_value: exp(value - max_value),
        array_max(log_weights),
    )
    return _apply_scalar_op(
        weights, lambda value, total: value / total, _array_sum(weights)
    )


def _posterior_mean(
    prior: str, counts: str, excluded_counts: str, strength: float
) -> Column:
    """Return the Dirichlet posterior mean, excluding the counts that a lower hierarchy level will add."""
    remaining_counts = zip_with(
        counts,
        excluded_counts,
        lambda count, excluded: greatest(F.round(count - excluded, 6), lit(0.0)),
    )
    weights = zip_with(
        remaining_counts, prior, lambda count, prob: count + strength * prob
    )
    return _apply_scalar_op(
        weights, lambda value, total: value / total, _array_sum(weights)
    )


def _adjust_prior_by_country(
    languages: Sequence[str], suffix_languages: Mapping[str, str], config: PriorConfig
) -> Column:
    tld = substring_index("suffix", ".", -1)
    weight = config.native_pages
    tlds_per_language = (
        [
            code
            for code, tld_language in suffix_languages.items()
            if tld_language == language
        ]
        for language in languages
    )
    native_mask = array(
        *(tld.isin(codes).cast("double") for codes in tlds_per_language)
    )
    adjusted_prior = zip_with(
        "prior",
        native_mask,
        lambda prob, is_native: (1 - weight) * prob + weight * is_native,
    )
    return when(array_max(native_mask) > 0, adjusted_prior).otherwise(col("prior"))


def _declaration_likelihoods(
    declared_counts: Mapping[int, np.ndarray], num_languages: int, config: PriorConfig
) -> Column:
    """Estimate P(declared | language). Template defaults that appear across all languages carry little weight."""
    prior = (
        config.honest_markup * np.eye(num_languages)
        + (1 - config.honest_markup) / num_languages
    )
    counts = (
        np.array(
            [
                declared_counts.get(index + 1, np.zeros(num_languages))
                for index in range(num_languages)
            ]
        )
        + config.strength * prior
    )
    likelihoods = np.vstack([np.ones(num_languages), counts / counts.sum(axis=0)])
    return F.slice(
        lit(likelihoods.ravel()), col("claim") * num_languages + 1, num_languages
    )


def _most_likely_language(weights: str, languages: Sequence[str]) -> Column:
    return element_at(
        lit(list(languages)), array_position(weights, array_max(weights)).cast("int")
    )
