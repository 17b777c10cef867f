"""Lexicon-based toxicity scoring with fuzzy matching and context weighting.

The lexicon is learned from labelled documents and optional seed terms. Each distinct word is matched against the
terms' Levenshtein automata. Hits are downweighted inside quotation marks or near reported-speech markers, and
upweighted near second-person words. Logistic regression computes the score from the text's length and its hit
weight in excess of the background level.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    desc,
    exp,
    greatest,
    lit,
    log1p,
    pmod,
    size,
    sqrt,
    struct,
    when,
)

from tradelake.llm.automaton import LexiconAutomaton
from tradelake.llm.batches import (
    Tokens,
    to_list_array,
    to_numpy,
    hash_strings,
    hash_windows,
    apply_text_udf,
    iter_text_slices,
    tokenize,
)
from tradelake.llm.samples import NUM_FOLDS, labelled_texts
from tradelake.llm.storage import materialize, workspace

QUOTATION_MARKS = list('"“”„«»')
# Words that report or discuss speech, in English, French, German and Spanish.
REPORTING_WORDS = """said says wrote writes called quote quoted reported word words term phrase insult slur means
dit écrit mot terme insulte
sagte schrieb nannte wort begriff beleidigung
dijo escribió llamó palabra insulto""".split()
# Words that address the reader, in the same languages.
SECOND_PERSON_WORDS = (
    "you your yours yourself u toi vous bist dich dir dein deine eres usted tú".split()
)
# Digits and symbols commonly substituted for letters.
LEETSPEAK_MAP = str.maketrans("013457@$!", "oieastasi")

CONTEXT_TOKENS = 8
QUOTATION_TOKENS = 40
QUOTED, REPORTED, ADDRESSED = 0.3, 0.5, 2.0
LETTERS_PER_EDIT, MAX_EDITS = 5, 2

# Priors: the expected number of toxic terms, their usage rate in clean texts, the discount for misspellings,
# and logistic coefficients under which a single plain hit scores just below the default threshold.
_EXPECTED_TERMS = 200
_CLEAN_USAGE_RATE = 0.05
_MISSPELLING_DISCOUNT = 0.8
_PRIOR_COEFFICIENTS = (-4.0, 5.5, 0.0)
_MIN_WEIGHT = 0.1
_RARE_WORD_THRESHOLD = 2
_PAGE_CHARACTERS = 2_500


@dataclass(frozen=True)
class ToxicityModel:
    """Term weights, misspelling discounts, an allowlist of benign words similar to terms, and logistic coefficients.

    ``chance`` holds the per-character mean and variance of the weight that low-confidence terms add to clean text.
    """

    terms: dict[str, float]
    misspellings: dict[str, float] = field(default_factory=dict)
    ordinary_words: frozenset[str] = frozenset()
    chance: tuple[float, float] = (0.0, 0.0)
    curve: tuple[float, ...] = _PRIOR_COEFFICIENTS


def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    seed_terms: Iterable[str] = (),
    max_examples: int = 20_000,
    max_terms: int = 5_000,
) -> ToxicityModel:
    """Fit a model on up to ``max_examples`` documents labelled 0 or 1 in ``labels`` (``doc_id``, ``label``).

    The lexicon contains the ``seed_terms`` and up to ``max_terms`` learned words. A lexicon overfits its training
    data, so the logistic regression is fitted on a calibration fold, using a lexicon trained without that fold.
    Null labels are skipped. With no labels, the model contains only the seed terms.
    """
    with workspace(documents.sparkSession) as temp_dir:
        examples = materialize(
            labelled_texts(documents, labels, max_examples), temp_dir
        ).rows
        seed_weights = {term.lower(): 1.0 for term in seed_terms}
        is_calibration = pmod(F.hash("text"), lit(NUM_FOLDS)) == 0
        fold_model = _fit_lexicon(
            examples.filter(~is_calibration), seed_weights, max_terms, temp_dir
        )
        evidence = (
            examples.filter(is_calibration)
            .select("label", _evidence(fold_model).alias("seen"))
            .filter(col("seen.hits") > 0)
        )
        samples = np.array(
            sorted(
                evidence.select(
                    "label", *_logistic_features(fold_model, "seen")
                ).collect()
            ),
            float,
        ).reshape(-1, 4)
        return replace(
            _fit_lexicon(examples, seed_weights, max_terms, temp_dir),
            curve=_fit_logistic_regression(samples),
        )


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``doc_id``, a ``score`` in [0, 1], counts of all ``hits`` and ``quoted_hits``, and the sorted ``terms``.

    The result has one row per row of ``documents`` (``doc_id``, ``text``), including duplicates and null ids. Texts
    without hits, including null and empty ones, score 0. Long texts are not truncated. A word matching several terms
    resolves to the one with the highest weight, with ties broken by sort order. Other columns are ignored, and empty
    input produces an empty result.
    """
    evidence = documents.select("doc_id", _evidence(model).alias("seen"))
    return evidence.select(
        "doc_id",
        _score(model, "seen").alias("score"),
        "seen.hits",
        "seen.quoted_hits",
        "seen.terms",
    )


def drop_toxic(
    documents: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Keep the rows whose ``score_toxicity`` score is below ``threshold``, preserving all columns."""
    evidence = documents.select(
        struct("*").alias("row"), _evidence(model).alias("seen")
    )
    return evidence.filter(_score(model, "seen") < threshold).select("row.*")


class _Matcher:
    """Per-task lexicon matcher. The automaton is built lazily, so it is never serialized."""

    def __init__(self, model: ToxicityModel):
        self.model = model
        self.terms = sorted(model.terms)
        self._automaton = None

    def near(self, word: str) -> tuple[tuple[int, int], ...]:
        if self._automaton is None:
            max_edits = [
                min(len(term) // LETTERS_PER_EDIT, MAX_EDITS) for term in self.terms
            ]
            self._automaton = LexiconAutomaton(self.terms, max_edits)
        skip_normalization = (
            word.isalpha() or word.isdigit() or word in self.model.terms
        )
        return self._automaton.matches(
            word if skip_normalization else word.translate(LEETSPEAK_MAP)
        )

    def neighbours(self, words: list[str]) -> pa.Array:
        word_matches = (
            [] if word in self.model.terms else self.near(word) for word in words
        )
        return pa.array(
            [
                [self.terms[term_id] for term_id, _ in matches]
                for matches in word_matches
            ],
            pa.list_(pa.string()),
        )

    def evidence(self, texts: list[str]) -> pa.Array:
        tokens = _tokenize(texts)
        weights = np.zeros(len(tokens.vocabulary))
        term_ids = np.zeros(len(tokens.vocabulary), np.int64)
        for code, word in enumerate(to_numpy(tokens.vocabulary)):
            if (matches := self.near(word)) and word not in self.model.ordinary_words:
                neg_weight, term_ids[code] = min(
                    (-self._weight(term_id, edits), term_id)
                    for term_id, edits in matches
                )
                weights[code] = -neg_weight
        hits = np.flatnonzero((weights > 0)[tokens.codes])
        doc_indices = np.searchsorted(tokens.offsets, hits, side="right") - 1
        multipliers, is_quoted = _context_weights(tokens, hits, doc_indices)
        codes = tokens.codes[hits]
        _, inverse, counts = np.unique(
            doc_indices * len(weights) + codes, return_inverse=True, return_counts=True
        )
        # Terms with weight 1 count fully on every occurrence. Repeats of low-confidence terms add little evidence.
        hit_weights = (
            weights[codes] * multipliers * counts[inverse] ** (weights[codes] - 1)
        )
        doc_terms = np.unique(np.column_stack([doc_indices, term_ids[codes]]), axis=0)
        offsets = np.searchsorted(doc_terms[:, 0], np.arange(len(texts) + 1))
        columns = {
            "weight": np.bincount(doc_indices, hit_weights, len(texts)).astype(float),
            "length": list(map(len, texts)),
            "hits": np.bincount(doc_indices, minlength=len(texts)),
            "quoted_hits": np.bincount(doc_indices[is_quoted], minlength=len(texts)),
            "terms": to_list_array(
                pa.array(self.terms, pa.string()).take(doc_terms[:, 1]), offsets
            ),
        }
        return pa.record_batch(columns).to_struct_array()

    def _weight(self, term_id: int, edits: int) -> float:
        term = self.terms[term_id]
        return (
            self.model.terms[term]
            * self.model.misspellings.get(term, _MISSPELLING_DISCOUNT) ** edits
        )


def _tokenize(texts: list[str]) -> Tokens:
    return tokenize([text.lower() for text in texts], joiners="*@$!")


def _context_weights(
    tokens: Tokens, hits: np.ndarray, doc_indices: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each hit's context multiplier and whether it is quoted."""
    doc_starts = tokens.offsets[doc_indices]
    doc_ends = tokens.offsets[doc_indices + 1]

    def count_in_window(
        positions: np.ndarray, before: int | np.ndarray, after: int
    ) -> np.ndarray:
        start = np.maximum(hits - before, doc_starts)
        stop = np.minimum(hits + after + 1, doc_ends)
        return np.searchsorted(positions, stop) - np.searchsorted(positions, start)

    quote_positions, reporting_positions, second_person_positions = (
        np.flatnonzero(
            to_numpy(pc.is_in(tokens.vocabulary, pa.array(words)))[tokens.codes]
        )
        for words in (QUOTATION_MARKS, REPORTING_WORDS, SECOND_PERSON_WORDS)
    )
    has_open_quote = count_in_window(quote_positions, hits - doc_starts, 0) % 2 == 1
    is_quoted = (
        has_open_quote
        & (count_in_window(quote_positions, QUOTATION_TOKENS, 0) > 0)
        & (count_in_window(quote_positions, 0, QUOTATION_TOKENS) > 0)
    )
    is_addressed = (
        count_in_window(second_person_positions, CONTEXT_TOKENS, CONTEXT_TOKENS) > 0
    )
    is_reported = (
        count_in_window(reporting_positions, CONTEXT_TOKENS, CONTEXT_TOKENS) > 0
    )
    return (
        np.select([is_quoted, is_addressed], [QUOTED, ADDRESSED], 1.0)
        * np.where(is_reported, REPORTED, 1.0),
        is_quoted,
    )


def _evidence(model: ToxicityModel) -> Column:
    schema = (
        "weight double, length long, hits long, quoted_hits long, terms array<string>"
    )
    return apply_text_udf(_Matcher(model).evidence, schema, "text")


def _logistic_features(model: ToxicityModel, evidence_column: str) -> list[Column]:
    (mean, variance), length = model.chance, col(f"{evidence_column}.length")
    excess = greatest(
        col(f"{evidence_column}.weight") - mean * length - sqrt(variance * length),
        lit(0.0),
    )
    return [lit(1.0), log1p(excess), log1p(length / _PAGE_CHARACTERS)]


def _score(model: ToxicityModel, evidence_column: str) -> Column:
    logit = sum(
        coef * feature
        for coef, feature in zip(
            model.curve, _logistic_features(model, evidence_column), strict=True
        )
    )
    return when(col(f"{evidence_column}.hits") > 0, 1 / (1 + exp(-logit))).otherwise(
        0.0
    )


def _fit_lexicon(
    examples: DataFrame, seed_weights: dict[str, float], max_terms: int, temp_dir: str
) -> ToxicityModel:
    word_counts = materialize(_word_usage(examples), temp_dir).rows
    learned_terms, (total_chars,) = (
        _learn_terms(word_counts, max_terms),
        examples.agg(F.sum(F.length("text"))).first(),
    )
    model = ToxicityModel(
        {row.word: row.weight for row in learned_terms} | seed_weights,
        chance=_background_hit_moments(learned_terms, total_chars),
    )
    return _fit_spelling_variants(model, word_counts, 20 * max_terms)


def _word_usage(examples: DataFrame) -> DataFrame:
    """Compute the document frequency of each ``word`` in ``clean`` and ``toxic`` texts.

    Toxic texts are deduplicated by the two tokens surrounding the word's first occurrence. Otherwise every rare word
    in a heavily duplicated text would look like a toxic term.
    """
    occurrences = examples.mapInArrow(
        _extract_word_occurrences, "word string, context long, clean long"
    )
    return occurrences.groupBy("word").agg(
        F.sum("clean").alias("clean"), count_distinct("context").alias("toxic")
    )


def _extract_word_occurrences(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows, texts in iter_text_slices(batch["text"]):
            tokens = _tokenize([f"^ {text} ^" for text in texts])
            doc_indices = tokens.owners()
            vocab_size = len(tokens.vocabulary)
            is_word = to_numpy(
                pc.utf8_is_alnum(pc.utf8_slice_codeunits(tokens.vocabulary, 0, 1))
            )
            first_positions = np.unique(
                doc_indices * vocab_size + tokens.codes, return_index=True
            )[1]
            first_positions = first_positions[is_word[tokens.codes[first_positions]]]
            is_toxic = to_numpy(batch["label"][rows])[doc_indices[first_positions]] == 1
            contexts = hash_windows(hash_strings(tokens.vocabulary)[tokens.codes], 3)[
                first_positions[is_toxic] - 1
            ]
            words = tokens.vocabulary.take(tokens.codes[first_positions[is_toxic]])
            zero_counts = np.zeros(len(contexts), np.int64)
            yield pa.record_batch(
                {
                    "word": words,
                    "context": contexts.view(np.int64),
                    "clean": zero_counts,
                }
            )
            codes, counts = np.unique(
                tokens.codes[first_positions[~is_toxic]], return_counts=True
            )
            words = tokens.vocabulary.take(codes)
            yield pa.record_batch(
                {
                    "word": words,
                    "context": pa.nulls(len(words), pa.int64()),
                    "clean": counts,
                }
            )


def _learn_terms(word_counts: DataFrame, max_terms: int) -> list[Row]:
    """Return the top words by posterior probability of being a toxic term rather than independent of the label."""
    vocab_size, clean_total, toxic_total = word_counts.agg(
        count("*"), F.sum("clean"), F.sum("toxic")
    ).first()
    if not clean_total or not toxic_total:
        return []
    toxic_fraction = toxic_total / (clean_total + toxic_total)
    log_odds = (
        math.log(min(_EXPECTED_TERMS / vocab_size, 0.01))
        + col("toxic")
        * math.log((1 - _CLEAN_USAGE_RATE * (1 - toxic_fraction)) / toxic_fraction)
        + col("clean") * math.log(_CLEAN_USAGE_RATE)
    )
    candidates = word_counts.withColumn("weight", 1 / (1 + exp(-log_odds))).filter(
        col("weight") >= _MIN_WEIGHT
    )
    return candidates.orderBy(desc("weight"), "word").limit(max_terms).collect()


def _background_hit_moments(
    learned_terms: list[Row], total_chars: int
) -> tuple[float, float]:
    """Estimate the background weight's mean and variance, assuming false-positive terms occur at their sample rate."""
    rates = [
        (row.weight, (1 - row.weight) * (row.clean + row.toxic) / total_chars)
        for row in learned_terms
    ]
    return sum(weight * rate for weight, rate in rates), sum(
        weight**2 * rate for weight, rate in rates
    )


def _fit_spelling_variants(
    model: ToxicityModel, word_counts: DataFrame, max_words: int
) -> ToxicityModel:
    """Fit the allowlist and misspelling discounts from words that fuzzy-match a term.

    Words at least as common in clean texts as in toxic ones are allowlisted. Rare words are a proxy for
    out-of-vocabulary words: the more of them are clean, the lower the weight of an unseen variant of that term.
    """
    matched_terms = apply_text_udf(_Matcher(model).neighbours, "array<string>", "word")
    variants = word_counts.withColumn("terms", matched_terms).filter(size("terms") > 0)
    allowlist, labels_by_term = set(), {}
    for row in variants.orderBy(desc("clean"), "word").limit(max_words).collect():
        if row.clean >= row.toxic:
            allowlist.add(row.word)
        if row.clean + row.toxic <= _RARE_WORD_THRESHOLD:
            for term in row.terms:
                labels_by_term.setdefault(term, []).append(row.clean < row.toxic)
    discounts = {
        term: _MISSPELLING_DISCOUNT * (sum(labels) + 1) / (len(labels) + 1)
        for term, labels in labels_by_term.items()
    }
    return replace(model, misspellings=discounts, ordinary_words=frozenset(allowlist))


def _fit_logistic_regression(examples: np.ndarray) -> tuple[float, ...]:
    """Fit logistic regression with damped Newton steps, regularized towards the prior for stability with few labels."""
    labels = examples[:, 0]
    features = examples[:, 1:]
    prior = np.array(_PRIOR_COEFFICIENTS)
    coefficients = prior.copy()
    for _ in range(100):
        probabilities = (1 + np.tanh(features @ coefficients / 2)) / 2
        hessian = (
            features.T * (probabilities * (1 - probabilities))
        ) @ features + np.eye(len(prior))
        step = np.linalg.solve(
            hessian, features.T @ (labels - probabilities) - (coefficients - prior)
        )
        coefficients += step / max(np.abs(step).max(), 1)
        if np.abs(step).max() < 1e-9:
            break
    return tuple(coefficients.tolist())
