"""Identify the languages in a document and estimate their proportions.

Based on Lui, Lau and Baldwin, "Automatic Detection and Language Identification of Multilingual
Documents" (2014). A document is modelled as a mixture: each short span comes from one language,
with a likelihood given by that language's byte n-grams. Expectation-maximization (EM) fits the
mixture weights. Languages are then added in descending order of weight, and the set with the best
penalized likelihood is selected, so that an isolated name or loanword does not add a language.
"""

import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadlake.llm.arrays import (
    flatten_bytes,
    sliding_window_integers,
    counts_to_offsets,
    ranges,
    text_slices,
    text_udf,
)
from leadlake.llm.frames import with_derived_columns

UNDETERMINED = "und"
# Together with the n-gram table size, this caps the model at 256 MB.
MAX_LANGUAGES = 256

_NGRAM_ORDERS = (2, 3, 4)
_HASH_BITS = 18
_SPAN_BYTES = 64
_EM_STEPS = 10
_PENALTY = 2.0
# Probability mass spread uniformly over all n-grams, so an unseen n-gram favours no language.
_SMOOTHING = 0.01
# Lower bound on a language's log likelihood for a span, relative to the most likely language.
_LOG_FLOOR = -60.0
_LETTER_BYTES = re.sub(rb"[^a-z\x80-\xff]", b" ", bytes(range(256)))
_OUTPUT_COLUMNS = ("lang_pred", "lang_score", "lang_mixture")


@dataclass(frozen=True)
class LanguageModel:
    """Log probabilities of hashed n-grams, with one row per language."""

    languages: list[str]
    log_probabilities: np.ndarray


def train_language_model(labelled_df: DataFrame) -> LanguageModel:
    """Train a model by counting the n-grams in ``text`` per ``lang``, pre-aggregating in each task.

    Rows with a null ``lang`` or no letters are ignored. Duplicate rows are counted each time.
    Raises ``ValueError`` if there are more than ``MAX_LANGUAGES`` languages.
    """
    training_df = labelled_df.select("lang", "text").dropna()
    if labelled_df.select("lang").dropna().distinct().count() > MAX_LANGUAGES:
        raise ValueError(f"there are more than {MAX_LANGUAGES} languages")
    partial_counts_df = training_df.mapInArrow(
        _count_ngrams, "lang string, ngram bigint, count bigint"
    )
    lang, ngram, count = (
        partial_counts_df.groupBy("lang", "ngram").sum("count").toArrow().columns
    )
    languages = lang.unique().sort()
    counts = np.zeros((len(languages), 1 << _HASH_BITS), np.float32)
    counts[pc.index_in(lang, languages).to_numpy(), ngram.to_numpy()] = count.to_numpy()
    counts *= (1 - _SMOOTHING) / counts.sum(axis=1, keepdims=True)
    return LanguageModel(
        languages.to_pylist(), np.log(counts + _SMOOTHING / (1 << _HASH_BITS))
    )


def identify_languages(
    docs: DataFrame,
    model: LanguageModel,
    max_languages: int = MAX_LANGUAGES,
    penalty: float = _PENALTY,
) -> DataFrame:
    """Add ``lang_pred``, ``lang_score`` and ``lang_mixture``, predicted from the full text only.

    The mixture maps each selected language to its proportion of the text. ``lang_pred`` is the
    language with the largest proportion, with ties broken by name. Each additional language must
    improve the log likelihood by ``penalty`` times the log of the text length. The score, from 0 to
    1, is the expected proportion of the text in ``lang_pred``, so both mixed and ambiguous texts
    score low. By default a mixture may include all of the model's languages.

    Null texts and texts without letters are ``UNDETERMINED`` with a score of 0, as are all texts if
    the model is empty. Text in a language not seen in training gets the closest known language.
    """
    prediction = _verdict(docs, model, max_languages, penalty)
    return with_derived_columns(
        docs,
        prediction,
        lambda fields: {name: fields[name] for name in _OUTPUT_COLUMNS},
    )


def filter_by_language_score(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.5
) -> DataFrame:
    """Return the rows of ``docs`` with a language score of at least ``min_score``, unchanged.

    Scoring and language selection match the defaults of ``identify_languages``.
    An empty model cannot score texts, so in that case only texts without letters are dropped.
    """
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    return docs.where(
        _verdict(docs, model, MAX_LANGUAGES, _PENALTY)["lang_score"] >= min_score
    )


def _verdict(
    docs: DataFrame, model: LanguageModel, max_languages: int, penalty: float
) -> Column:
    labels = pa.array([*model.languages, UNDETERMINED])
    broadcast_log_probs = docs.sparkSession.sparkContext.broadcast(
        model.log_probabilities
    )

    def predict_batch(texts: pa.Array) -> pa.Array:
        weights, scores = np.zeros((2, len(texts), len(labels)))
        valid_rows = pc.indices_nonzero(
            pc.match_substring_regex(texts, r"\pL")
        ).to_numpy()
        if len(valid_rows) and len(broadcast_log_probs.value):
            spans = _Spans.of(texts.take(valid_rows), broadcast_log_probs.value)
            fitted = _fit_mixtures(spans, max_languages, penalty)
            weights[valid_rows, :-1], scores[valid_rows, :-1] = (
                matrix.T for matrix in fitted
            )
        top_lang_ids = np.where(
            weights.any(axis=1), weights.argmax(axis=1), len(labels) - 1
        )
        rows, lang_ids = np.nonzero(weights)
        offsets = counts_to_offsets(np.bincount(rows, minlength=len(texts))).astype(
            np.int32
        )
        mixtures = pa.MapArray.from_arrays(
            offsets, labels.take(lang_ids), weights[rows, lang_ids]
        )
        top_scores = scores[np.arange(len(texts)), top_lang_ids].clip(0, 1)
        return pa.StructArray.from_arrays(
            [labels.take(top_lang_ids), top_scores, mixtures], _OUTPUT_COLUMNS
        )

    return_schema = (
        "lang_pred string, lang_score double, lang_mixture map<string, double>"
    )
    return text_udf(predict_batch, return_schema)("text")


def _hash_ngrams(texts: pa.Array) -> tuple[list[np.ndarray], np.ndarray]:
    """Hash the n-grams ending in or just after a word; return hashes per order and text offsets."""
    padding = " " * max(_NGRAM_ORDERS)
    data, offsets = flatten_bytes(
        pc.binary_join_element_wise(padding, " ", pc.utf8_lower(texts))
    )
    windows = sliding_window_integers(
        np.frombuffer(data.tobytes().translate(_LETTER_BYTES), np.uint8), 4
    )[:-3]
    valid_positions = np.flatnonzero(windows >> 16 != 0x2020)
    windows = windows[valid_positions]
    # Knuth's multiplicative hash of the trailing bytes. No byte is zero, so orders stay distinct.
    hashes_by_order = [
        (windows >> 32 - 8 * order) * 2654435761 >> 32 - _HASH_BITS
        for order in _NGRAM_ORDERS
    ]
    return [hashes.astype(np.intp) for hashes in hashes_by_order], np.searchsorted(
        valid_positions, offsets
    )


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts_by_lang = defaultdict(lambda: np.zeros(1 << _HASH_BITS, np.int64))
    for batch in batches:
        for lang in batch["lang"].unique():
            texts = batch["text"].filter(pc.equal(batch["lang"], lang))
            for chunk in text_slices(texts):
                for ngrams in _hash_ngrams(texts[chunk])[0]:
                    np.add.at(counts_by_lang[lang.as_py()], ngrams, 1)
    for lang, counts in counts_by_lang.items():
        ngram_ids = np.flatnonzero(counts)
        columns = {
            "lang": pa.repeat(lang, len(ngram_ids)),
            "ngram": ngram_ids,
            "count": counts[ngram_ids],
        }
        yield pa.record_batch(columns)


@dataclass(frozen=True)
class _Spans:
    """The concatenated spans of a batch of texts. Matrices have one row per language."""

    counts: np.ndarray
    lengths: np.ndarray
    likelihoods: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, log_probabilities: np.ndarray) -> "_Spans":
        hashes_by_order, offsets = _hash_ngrams(texts)
        counts = -(-np.diff(offsets) // _SPAN_BYTES)
        # Split each text into equal-length spans so that none is too short to classify.
        lengths = np.repeat(np.diff(offsets) / counts, counts)
        starts = np.repeat(offsets[:-1], counts) + (ranges(0, counts) * lengths).astype(
            np.int64
        )
        log_likelihoods = [
            sum(
                np.add.reduceat(lang_log_probs.take(ngrams), starts)
                for ngrams in hashes_by_order
            )
            for lang_log_probs in log_probabilities
        ]
        # The n-grams overlap, so each byte has been counted sum(_NGRAM_ORDERS) times.
        log_ratios = (
            np.array(log_likelihoods, float) - np.max(log_likelihoods, axis=0)
        ) / sum(_NGRAM_ORDERS)
        return cls(counts, lengths, np.exp(np.maximum(log_ratios, _LOG_FLOOR)))

    def only(self, text_indices: np.ndarray) -> "_Spans":
        """Return the spans of the texts at ``text_indices``."""
        span_indices = ranges(
            counts_to_offsets(self.counts)[text_indices], self.counts[text_indices]
        )
        return _Spans(
            self.counts[text_indices],
            self.lengths[span_indices],
            self.likelihoods.take(span_indices, axis=1),
        )

    def total(self, values: np.ndarray) -> np.ndarray:
        """Sum per-span values for each text."""
        return np.add.reduceat(values, counts_to_offsets(self.counts)[:-1], axis=-1)

    def joint(self, weights: np.ndarray) -> np.ndarray:
        """Return the joint probability of each language and span."""
        return self.likelihoods * np.repeat(weights, self.counts, axis=1)

    def refit(self, weights: np.ndarray, steps: int = _EM_STEPS) -> np.ndarray:
        """Run EM from the initial mixture ``weights``. A weight that starts at 0 remains 0."""
        for _ in range(steps):
            joint = self.joint(weights)
            weights = self.total(joint / joint.sum(axis=0)) / self.counts
        return weights


def _fit_mixtures(
    spans: _Spans, max_languages: int, penalty: float
) -> tuple[np.ndarray, ...]:
    """Return the mixture weights for each text's best language set, and per-language scores."""
    num_languages = len(spans.likelihoods)
    full_weights = spans.refit(np.ones((num_languages, len(spans.counts))))
    ranks = np.argsort(np.argsort(-full_weights, axis=0, kind="stable"), axis=0)
    lang_penalty = penalty * np.log(spans.total(spans.lengths))
    best_weights = full_weights.copy()
    best_objective = np.full(len(lang_penalty), -np.inf)
    for top_k in range(1, min(max_languages, num_languages) + 1):
        # Likelihoods are at most 1, so skip texts where the penalty alone rules out an improvement.
        active_rows = np.flatnonzero(best_objective < -top_k * lang_penalty)
        if not len(active_rows):
            break
        active_spans = spans.only(active_rows)
        initial_weights = (full_weights * (ranks < top_k))[:, active_rows]
        weights = active_spans.refit(initial_weights, _EM_STEPS if top_k > 1 else 1)
        objective = (
            active_spans.total(np.log(active_spans.joint(weights).sum(axis=0)))
            - top_k * lang_penalty[active_rows]
        )
        improved = objective > best_objective[active_rows]
        (
            best_weights[:, active_rows[improved]],
            best_objective[active_rows[improved]],
        ) = (weights[:, improved], objective[improved])
    # A pseudocount of one span, split across all languages, avoids overconfidence on short texts.
    return best_weights, spans.refit(full_weights * spans.counts + 1 / num_languages, 1)
