"""Toxicity scoring on deobfuscated text.

The classifier is a noisy-OR over the character n-grams of deobfuscated words: each n-gram has a small probability of
making a text toxic, and the score is the probability that at least one does. Non-toxic words have zero weight, so an
insult contributes equally regardless of text length.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cabpulse.llm import ragged
from cabpulse.llm.deobfuscation import (
    CharacterModel,
    fit_character_model,
    split_lattice_units,
    restore_texts,
)
from cabpulse.llm.selection import bounded_sample, is_frequent
from cabpulse.llm.tables import select_id_and_text, sanitized_text
from cabpulse.llm.tasks import (
    Columns,
    map_slices,
    prepare_session,
    release_memory,
    text_batch_slices,
)
from cabpulse.llm.words import WordCache, EncodedWords
from cabpulse.sources.scratch import scratch_scope, scratch_table

MAX_EXAMPLES = 30_000
MAX_NGRAMS = 100_000
THRESHOLD = 0.5

_NGRAM_LENGTHS = (4, 5, 6, 8)
_ITERATIONS = 300
# Smoothing pseudocount: every n-gram is treated as if it also occurred in this many non-toxic texts.
_PRIOR_CLEAN = 0.3
_MIN_OCCURRENCES = 4
_MIN_PROBABILITY = 1e-4


@dataclass(frozen=True)
class _NgramMatcher:
    grams: Sequence[str]

    def find(self, words: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
        """Return the word and n-gram indices of every match, ordered by word. A space marks a word boundary."""
        padded = pc.binary_join_element_wise(" ", words, " \n", "")
        matches = (
            self._automaton.iter(ragged.from_strings(padded)[0].tobytes().decode())
            if self.grams
            else ()
        )
        ends, ngram_idx = np.array(list(matches), np.int64).reshape(-1, 2).T
        return (
            np.searchsorted(
                ragged.lengths_to_bounds(pc.utf8_length(padded).to_numpy()),
                ends,
                "right",
            )
            - 1,
            ngram_idx,
        )

    @cached_property
    def _automaton(self) -> ahocorasick.Automaton:
        automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for ngram_idx, ngram in enumerate(self.grams):
            automaton.add_word(ngram, ngram_idx)
        automaton.make_automaton()
        return automaton


class ToxicityModel:
    """Noisy-OR toxicity classifier.

    ``chances`` maps each n-gram to its probability of making a text toxic. ``leak`` is the probability that a text
    with no matching n-grams is toxic.
    """

    def __init__(
        self,
        character_model: CharacterModel,
        ngram_probs: dict[str, float],
        leak: float,
    ):
        self.characters = character_model
        self.chances = ngram_probs
        self.leak = leak
        self._finder = _NgramMatcher(list(ngram_probs))
        self._remembered = WordCache(pa.float64())

    def score(self, texts: pa.Array) -> np.ndarray:
        units = split_lattice_units(texts)
        evidence = self._remembered.apply(self._evidence, units.distinct).to_numpy()
        has_evidence = evidence[units.codes] > 0
        matched = EncodedWords(
            units.distinct,
            units.codes[has_evidence],
            ragged.lengths_to_bounds(has_evidence)[units.bounds],
        )
        text_idx, codes, _ = matched.frequencies()
        return 1 - (1 - self.leak) * np.exp(
            -np.bincount(text_idx, evidence[codes], len(texts))
        )

    def _evidence(self, units: pa.StringArray) -> pa.Array:
        unit_idx, ngram_idx = self._finder.find(self.characters.decode(units))
        weights = -np.log1p(-np.fromiter(self.chances.values(), np.float64))
        return pa.array(
            np.bincount(unit_idx, weights[ngram_idx], len(units)), pa.float64()
        )


@scratch_scope()
def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    max_grams: int = MAX_NGRAMS,
) -> ToxicityModel:
    """Fit the character model on all documents and the classifier on ``labels`` (``doc_id`` and ``toxic``).

    The classifier is trained on a sample of at most ``max_examples`` labelled ids and has at most ``max_grams``
    weights. Labels containing a null are ignored, and an id with conflicting labels is treated as toxic. If there
    are no toxic examples, every score is 0.
    """
    character_model = fit_character_model(docs)
    doc_labels = labels.select("doc_id", "toxic").dropna().groupBy("doc_id")
    doc_labels = doc_labels.agg(
        F.bool_or(F.col("toxic").cast("boolean")).alias("toxic")
    )
    sample = F.broadcast(bounded_sample(doc_labels, "doc_id", max_examples))
    labelled = (
        select_id_and_text(docs)
        .join(sample, "doc_id")
        .groupBy("doc_id", "toxic")
        .agg(F.max("text").alias("text"))
    )
    examples = scratch_table(restore_texts(labelled.drop("doc_id"), character_model))
    candidates = _select_candidate_ngrams(examples, max_grams).toArrow().sort_by("gram")
    ngrams = candidates["gram"].to_pylist()
    toxic_ngrams = (
        _count_candidate_ngrams(examples.filter("toxic"), ngrams)
        .toArrow()["grams"]
        .combine_chunks()
    )
    probs, leak = _fit_noisy_or(
        toxic_ngrams, candidates["occurrences"].to_numpy(), examples.count()
    )
    return ToxicityModel(
        character_model,
        {ngrams[idx]: probs[idx] for idx in np.flatnonzero(probs)},
        leak,
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``doc_id`` and a ``score`` from 0 to 1 for every row, based only on its full text and without a shuffle.

    Null and empty texts score the model's leak probability. Duplicate rows and null ids are preserved, other columns
    are dropped, and empty input returns an empty result.
    """
    return docs.select(
        "doc_id", _build_score_column(docs.sparkSession, model).alias("score")
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Keep rows that score below ``threshold``, preserving all columns. Each row is scored on its own text."""
    return docs.filter(_build_score_column(docs.sparkSession, model) < threshold)


def _build_score_column(spark: SparkSession, model: ToxicityModel) -> Column:
    prepare_session(spark)
    broadcast_model = spark.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def toxicity(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for batch_slice in text_batch_slices(texts):
                yield pa.array(broadcast_model.value.score(texts[batch_slice]))
            release_memory()

    return toxicity(sanitized_text())


def _select_candidate_ngrams(examples: DataFrame, limit: int) -> DataFrame:
    """Select frequent n-grams that occur mostly in toxic examples. Each word is counted once per example."""

    def count_words(batch: pa.RecordBatch) -> Columns:
        words = EncodedWords.of(batch["text"])
        text_idx, codes, _ = words.frequencies()
        is_toxic = batch["toxic"].to_numpy(zero_copy_only=False)[text_idx]
        return [
            words.distinct,
            np.bincount(codes[is_toxic], minlength=len(words.distinct)),
            np.bincount(codes),
        ]

    sum_exprs = [F.sum(name).alias(name) for name in ("toxic", "occurrences")]
    word_counts = map_slices(
        examples, count_words, "word string, toxic bigint, occurrences bigint"
    )
    ngram_counts = (
        word_counts.groupBy("word")
        .agg(*sum_exprs)
        .withColumn("word", F.concat(F.lit(" "), "word", F.lit(" ")))
        .withColumn(
            "ahead",
            F.explode(
                F.regexp_extract_all(
                    "word", F.lit(f"(?=(.{{1,{max(_NGRAM_LENGTHS)}}}))")
                )
            ),
        )
        .withColumn("size", F.explode(F.lit(list(_NGRAM_LENGTHS))))
        .filter(F.length("ahead") >= F.col("size"))
        .groupBy(F.left("ahead", "size").alias("gram"))
        .agg(*sum_exprs)
    )
    candidates = scratch_table(
        ngram_counts.filter(f"toxic >= {_MIN_OCCURRENCES} and 2 * toxic > occurrences")
    )
    return candidates.filter(is_frequent(candidates, "toxic", limit))


def _count_candidate_ngrams(examples: DataFrame, ngrams: list[str]) -> DataFrame:
    """Count the occurrences of candidate n-grams in each example's distinct words."""
    broadcast_matcher = examples.sparkSession.sparkContext.broadcast(
        _NgramMatcher(ngrams)
    )

    def count_ngrams(batch: pa.RecordBatch) -> Columns:
        words = EncodedWords.of(batch["text"])
        text_idx, codes, _ = words.frequencies()
        word_idx, ngram_idx = broadcast_matcher.value.find(words.distinct.take(codes))
        packed_keys, counts = np.unique(
            text_idx[word_idx] << 32 | ngram_idx, return_counts=True
        )
        ngram_counts = pa.StructArray.from_arrays(
            [packed_keys & 0xFFFFFFFF, counts], ["gram", "n"]
        )
        return [
            ragged.to_lists(
                ngram_counts,
                np.searchsorted(packed_keys >> 32, np.arange(len(batch) + 1)),
            )
        ]

    return map_slices(examples, count_ngrams, "grams array<struct<gram int, n int>>")


def _fit_noisy_or(
    toxic_texts: pa.ListArray, occurrences: np.ndarray, n_texts: int
) -> tuple[np.ndarray, float]:
    """Fit the n-gram and leak probabilities by expectation maximization (EM).

    Each iteration distributes responsibility for every toxic text among its n-grams, then averages it per n-gram.
    An n-gram that only co-occurs with stronger predictors decays toward zero and is pruned.
    """
    text_idx = toxic_texts.value_parent_indices().to_numpy()
    ngram_idx, counts = (
        column.to_numpy() for column in toxic_texts.flatten().flatten()
    )
    probs = np.full(len(occurrences), 0.05)
    leak = 0.05
    for _ in range(_ITERATIONS):
        p_toxic = -np.expm1(
            np.log1p(-leak)
            + np.bincount(
                text_idx, counts * np.log1p(-probs)[ngram_idx], len(toxic_texts)
            )
        )
        probs = (
            probs
            * np.bincount(ngram_idx, counts / p_toxic[text_idx], len(probs))
            / (occurrences + _PRIOR_CLEAN)
        )
        leak = max(
            leak * np.sum(1 / p_toxic) / (n_texts + _PRIOR_CLEAN),
            _MIN_PROBABILITY if len(toxic_texts) else 0.0,
        )
        probs[probs < _MIN_PROBABILITY] = 0
        is_active = probs[ngram_idx] > 0
        text_idx = text_idx[is_active]
        ngram_idx = ngram_idx[is_active]
        counts = counts[is_active]
    return probs, float(leak)
