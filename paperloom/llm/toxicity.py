"""Toxicity scoring with positive-unlabelled (PU) learning, which needs no negative examples.

The negative-class risk is estimated from the unlabelled texts by subtracting the expected contribution of
the positives, with a non-negativity correction (Kiryo et al. 2017). Training uses every unlabelled text:
each shard gets its own NumPy classifier, fitted in a task, and Spark averages the weights.

A text's score is the maximum over its passages, so abuse is not diluted in long texts.
"""

import math
import string
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paperloom.llm.batches import slice_by_bytes, offsets
from paperloom.llm.scratch import workspace

# Each word yields itself and its prefixes of these lengths as terms, so inflected forms share features.
_STEM_CHARS = (3, 4, 5, 6)
_PUNCTUATION_TO_SPACE = bytes.maketrans(
    string.punctuation.encode(), b" " * len(string.punctuation)
)
_OTHER_PUNCTUATION = "¡¿«»‘’“”„…–—。、，！？"

_PASSAGE_WORDS = 400
# Term rates are per this many words. It is also added to each length to smooth the rates of very short texts.
_RATE_WORDS = 100
_SLICE_BYTES = 4 << 20


@dataclass(frozen=True)
class ToxicityTrainingConfig:
    """Training settings. Up to ``max_examples`` positive texts are sampled by hash. Of their ``max_candidates``
    most frequent terms, the ``max_terms`` most overrepresented relative to the corpus become features. A shard has
    about ``shard_texts`` unlabelled texts. These limits bound all data collected to the driver or sent to tasks.
    """

    max_examples: int = 5000
    max_candidates: int = 300_000
    max_terms: int = 4096
    min_evidence: float = 3.0
    shard_texts: int = 20_000
    min_shards: int = 2
    steps: int = 150
    learning_rate: float = 0.2
    penalty: float = 1e-5


@dataclass(frozen=True)
class ToxicityModel:
    """A logistic model over the rates of ``terms`` in a passage."""

    terms: pa.Array
    weights: np.ndarray
    bias: float

    def score(self, text: Column | str) -> Column:
        """Return each text's toxicity score, from 0 to 1. Null or empty texts are scored from the bias alone."""

        @F.arrow_udf("double")
        def toxicity(texts: pa.Array) -> pa.Array:
            scores = np.zeros(len(texts))
            for rows in slice_by_bytes(texts, _SLICE_BYTES):
                max_scores, _ = _Passages.of(texts[rows], self.terms).worst(
                    self.weights
                )
                scores[rows] = _sigmoid(max_scores + self.bias)
            return pa.array(scores)

        return toxicity(_sanitize_text(text))


def train_toxicity(
    positive_df: DataFrame,
    unlabelled_df: DataFrame,
    prior: float,
    config: ToxicityTrainingConfig = ToxicityTrainingConfig(),
    text_column: str = "text",
) -> ToxicityModel:
    """Train a model on confirmed toxic texts and an unlabelled corpus whose toxic fraction is ``prior``.

    Only the text column is read, with nulls treated as empty. Positives are deduplicated; the corpus is not.
    If either input is empty, or no discriminative term is found, the model scores every text with the prior.
    The result is independent of row order and partitioning.
    """
    if not 0 <= prior <= 1:
        raise ValueError("The prior is a share, from 0 to 1")
    prior = min(max(prior, 1e-6), 1 - 1e-6)
    text = _sanitize_text(text_column).alias("text")
    corpus_df = unlabelled_df.select(text)
    with workspace(corpus_df.sparkSession) as scratch:
        hashed_df = scratch.keep(
            positive_df.select(text).withColumn("draw", F.xxhash64("text"))
        )
        examples_df = scratch.keep(_sample_by_hash(hashed_df, config.max_examples))
        n_texts = corpus_df.count()
        terms = _select_discriminative_terms(examples_df, corpus_df, n_texts, config)
        if not len(terms):
            return ToxicityModel(terms, np.zeros(0), math.log(prior / (1 - prior)))
        positives = _Passages.from_table(
            _build_passage_features(examples_df, terms).toArrow()
        )

    def fit_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("draw")
        counts = shard["copies"].to_numpy()
        weights = _fit_weights(
            positives,
            _Passages.from_table(shard),
            counts / counts.sum(),
            len(terms),
            prior,
            config,
        )
        return pa.table(
            {
                "term_no": np.arange(len(weights)),
                "weight": weights * counts.sum() / n_texts,
            }
        )

    n_shards = max(config.min_shards, math.ceil(n_texts / config.shard_texts))
    shards = distribute_round_robin(
        _build_passage_features(corpus_df, terms), n_shards
    ).groupBy("shard")
    avg_weights_df = (
        shards.applyInArrow(fit_shard, "term_no long, weight double")
        .groupBy("term_no")
        .sum("weight")
    )
    weights = avg_weights_df.toArrow().sort_by("term_no")[1].to_numpy()
    return ToxicityModel(terms, weights[:-1], float(weights[-1]))


def distribute_round_robin(df: DataFrame, n_shards: int) -> DataFrame:
    """Return each distinct row once per assigned ``shard``, with its hash (``draw``) and count there (``copies``).

    Duplicates are assigned round-robin, starting from a shard chosen by the hash, to avoid skew.
    Assignment depends only on row content, so it is deterministic across task retries.
    """
    counts_df = df.groupBy(*df.columns).agg(F.count("*").alias("copies"))
    exploded_df = counts_df.withColumn("draw", F.xxhash64(*df.columns)).withColumn(
        "turn", F.explode(F.sequence(F.lit(0), F.least("copies", F.lit(n_shards)) - 1))
    )
    return exploded_df.select(
        *df.columns,
        "draw",
        ((F.pmod("draw", n_shards) + F.col("turn")) % n_shards).alias("shard"),
        F.ceil((F.col("copies") - F.col("turn")) / n_shards).alias("copies"),
    )


def _sanitize_text(text: Column | str) -> Column:
    return F.make_valid_utf8(F.coalesce(text, F.lit("")))


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)


def _sample_by_hash(hashed_df: DataFrame, sample_size: int) -> DataFrame:
    """Sample up to ``sample_size`` distinct texts. The cutoff uses only hashes, so texts never gather in one task."""
    cutoff = (
        hashed_df.select("draw")
        .distinct()
        .orderBy("draw")
        .limit(sample_size)
        .agg(F.max("draw"))
        .first()[0]
    )
    return hashed_df.filter(F.col("draw") <= cutoff).select("text").distinct()


class _Tokens(NamedTuple):
    """Dictionary-encoded tokens. ``forms`` holds the distinct words, then their stems (or null) per stem length."""

    word_no: np.ndarray
    sizes: np.ndarray
    forms: list[pa.Array]

    @classmethod
    def of(cls, texts: pa.Array) -> "_Tokens":
        cleaned = [
            text.translate(_PUNCTUATION_TO_SPACE).strip()
            for text in texts.cast(pa.binary()).to_pylist()
        ]
        token_lists = pc.ascii_split_whitespace(
            pa.array(cleaned, pa.binary()).view(pa.string())
        )
        encoded = token_lists.flatten().dictionary_encode()
        words = pc.utf8_lower(pc.utf8_trim(encoded.dictionary, _OTHER_PUNCTUATION))
        lengths = pc.utf8_length(words).to_numpy()
        forms = [pc.if_else(lengths > 0, words, None)]
        for stem_length in _STEM_CHARS:
            stems = pc.binary_join_element_wise(
                pc.utf8_slice_codeunits(words, 0, stem_length), "", "-"
            )
            forms.append(pc.if_else(lengths >= stem_length, stems, None))
        return cls(
            encoded.indices.to_numpy(), token_lists.value_lengths().to_numpy(), forms
        )

    def word_rates(self) -> np.ndarray:
        """Return each distinct word's rate, summed over all texts."""
        return np.bincount(
            self.word_no,
            np.repeat(_RATE_WORDS / (self.sizes + _RATE_WORDS), self.sizes),
        )

    def term_numbers(self, terms: pa.Array) -> np.ndarray:
        """Return the index in ``terms`` for each form and distinct word, or -1 if it is absent."""
        return (
            pc.index_in(pa.concat_arrays(self.forms), terms)
            .fill_null(-1)
            .to_numpy()
            .reshape(len(self.forms), -1)
        )


class _Passages(NamedTuple):
    """A sparse passage-by-term matrix of rates. Text ``t`` has one or more passages, starting at ``bounds[t]``."""

    passage_no: np.ndarray
    term_no: np.ndarray
    rate: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, terms: pa.Array) -> "_Passages":
        tokens = _Tokens.of(texts)
        n_passages = -(-tokens.sizes // _PASSAGE_WORDS)
        bounds = offsets(n_passages)
        word_bounds = offsets(tokens.sizes)
        term_indices = tokens.term_numbers(terms)
        matches = np.flatnonzero((term_indices >= 0).any(axis=0)[tokens.word_no])
        match_idx, form_idx = np.nonzero(term_indices.T[tokens.word_no[matches]] >= 0)
        positions = matches[match_idx]
        text_idx = np.searchsorted(word_bounds, positions, side="right") - 1
        passage_size = (tokens.sizes / n_passages)[text_idx]
        passage_idx = bounds[text_idx] + (
            (positions - word_bounds[text_idx]) / passage_size
        ).astype(np.int64)
        rate = _RATE_WORDS / (passage_size + _RATE_WORDS)
        return cls(
            passage_idx, term_indices[form_idx, tokens.word_no[positions]], rate, bounds
        )

    def to_batch(self) -> pa.RecordBatch:
        """Convert to a record batch with one row per text."""
        splits = np.searchsorted(self.passage_no, self.bounds)
        local_idx = self.passage_no - np.repeat(self.bounds[:-1], np.diff(splits))
        list_columns = [
            pa.ListArray.from_arrays(splits, values)
            for values in (local_idx, self.term_no, self.rate)
        ]
        return pa.record_batch(
            [np.diff(self.bounds), *list_columns],
            ["n_passages", "passage_no", "term_no", "rate"],
        )

    @classmethod
    def from_table(cls, table: pa.Table) -> "_Passages":
        bounds = offsets(table["n_passages"].to_numpy())
        local_idx, term_idx, rate = (
            pc.list_flatten(table[name]).to_numpy()
            for name in ("passage_no", "term_no", "rate")
        )
        return cls(
            local_idx + np.repeat(bounds[:-1], pc.list_value_length(table["rate"])),
            term_idx,
            rate,
            bounds,
        )

    def worst(self, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's maximum weighted sum and the index of the first passage that reaches it."""
        scores = np.bincount(
            self.passage_no, weights[self.term_no] * self.rate, self.bounds[-1]
        )
        max_scores = np.maximum.reduceat(scores, self.bounds[:-1])
        max_indices = np.flatnonzero(
            scores == np.repeat(max_scores, np.diff(self.bounds))
        )
        return max_scores, max_indices[np.searchsorted(max_indices, self.bounds[:-1])]

    def gradient(
        self, passage_indices: np.ndarray, logit_grads: np.ndarray, n_terms: int
    ) -> np.ndarray:
        """Return the loss gradient for the weights, then the bias, given its gradient at the passages' logits."""
        grads = np.bincount(passage_indices, logit_grads, self.bounds[-1])
        return np.append(
            np.bincount(self.term_no, grads[self.passage_no] * self.rate, n_terms),
            logit_grads.sum(),
        )


def _build_passage_features(texts_df: DataFrame, terms: pa.Array) -> DataFrame:
    def extract_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for texts in _iter_text_slices(batches):
            yield _Passages.of(texts, terms).to_batch()

    return texts_df.mapInArrow(
        extract_features,
        "n_passages long, passage_no array<long>, term_no array<int>, rate array<double>",
    )


def _iter_text_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Array]:
    return (
        batch["text"][rows]
        for batch in batches
        for rows in slice_by_bytes(batch["text"], _SLICE_BYTES)
    )


def _select_discriminative_terms(
    examples_df: DataFrame,
    corpus_df: DataFrame,
    n_texts: int,
    config: ToxicityTrainingConfig,
) -> pa.Array:
    """Select terms overrepresented in the examples relative to the corpus, by Poisson likelihood ratio."""

    def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tokens in map(_Tokens.of, _iter_text_slices(batches)):
            text_idx = np.repeat(np.arange(len(tokens.sizes)), tokens.sizes)
            rates = (_RATE_WORDS / (tokens.sizes + _RATE_WORDS))[text_idx]
            for form in tokens.forms:
                occurrences = pa.table(
                    {"term": form.take(tokens.word_no), "text": text_idx, "rate": rates}
                ).drop_null()
                stats = occurrences.group_by("term", use_threads=False).aggregate(
                    [("text", "count_distinct"), ("rate", "sum")]
                )
                yield from stats.rename_columns(
                    ["term", "n_texts", "rate"]
                ).to_batches()

    by_term = examples_df.mapInArrow(
        count_terms, "term string, n_texts long, rate double"
    ).groupBy("term")
    repeated_df = by_term.agg(
        F.sum("n_texts").alias("n_texts"), F.sum("rate").alias("rate")
    ).filter("n_texts > 1")
    candidates = (
        repeated_df.orderBy(F.desc("n_texts"), "term")
        .limit(config.max_candidates)
        .toArrow()
    )
    terms = candidates["term"].combine_chunks()
    if not len(terms) or not n_texts:
        return terms[:0]

    def sum_term_rates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rates = np.zeros(len(terms) + 1)
        for tokens in map(_Tokens.of, _iter_text_slices(batches)):
            word_rates = np.tile(tokens.word_rates(), len(tokens.forms))
            rates += np.bincount(
                tokens.term_numbers(terms).ravel() + 1, word_rates, len(rates)
            )
        seen_indices = np.flatnonzero(rates[1:])
        yield pa.record_batch(
            {"term_no": seen_indices, "rate": rates[1:][seen_indices]}
        )

    totals = (
        corpus_df.mapInArrow(sum_term_rates, "term_no long, rate double")
        .groupBy("term_no")
        .sum("rate")
        .toArrow()
    )
    baseline_rates = (np.bincount(totals[0], totals[1], len(terms)) + 1e-3) / n_texts
    lift = np.maximum(
        candidates["rate"].to_numpy() / examples_df.count() / baseline_rates, 1
    )
    evidence = candidates["n_texts"].to_numpy() * (np.log(lift) - 1 + 1 / lift)
    top_indices = np.argsort(-evidence, kind="stable")[: config.max_terms]
    return terms.take(top_indices[evidence[top_indices] >= config.min_evidence])


def _fit_weights(
    positives: _Passages,
    unlabelled: _Passages,
    sample_weights: np.ndarray,
    n_terms: int,
    prior: float,
    config: ToxicityTrainingConfig,
) -> np.ndarray:
    """Minimise the non-negative PU risk with sigmoid loss using Adam. Return the weights followed by the bias.

    Unlabelled texts are weighted by ``sample_weights``, which sum to 1. Term weights are clipped at 0 so that
    benign words cannot offset abusive ones.
    """
    params = np.append(np.zeros(n_terms), math.log(prior / (1 - prior)))
    momentum, variance = np.zeros((2, n_terms + 1))
    for step in range(1, config.steps + 1):
        (pos_scores, pos_idx), (unl_scores, unl_idx) = (
            texts.worst(params[:-1]) for texts in (positives, unlabelled)
        )
        pos_scores = _sigmoid(pos_scores + params[-1])
        unl_scores = _sigmoid(unl_scores + params[-1])
        pos_grads = -prior * pos_scores * (1 - pos_scores) / len(pos_scores)
        unl_grads = unl_scores * (1 - unl_scores) * sample_weights
        negative_class_risk = unl_scores @ sample_weights - prior * pos_scores.mean()
        if negative_class_risk >= 0:
            # The positive-class risk has the same gradient as the positives' term in the negative-class risk.
            pos_grads *= 2
        else:
            # A risk below zero indicates overfitting to the positives, so take a gradient ascent step on it.
            pos_grads, unl_grads = -pos_grads, -unl_grads
        gradient = positives.gradient(pos_idx, pos_grads, n_terms)
        gradient += unlabelled.gradient(unl_idx, unl_grads, n_terms)
        gradient[:-1] += config.penalty * params[:-1]
        momentum = 0.9 * momentum + 0.1 * gradient
        variance = 0.99 * variance + 0.01 * gradient**2
        direction = (
            momentum / (1 - 0.9**step) / (np.sqrt(variance / (1 - 0.99**step)) + 1e-4)
        )
        params -= config.learning_rate * (1 - step / config.steps) * direction
        np.maximum(params[:-1], 0, out=params[:-1])
    return params
