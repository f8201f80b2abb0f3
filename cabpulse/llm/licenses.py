"""Licence detection: classify the licence family of each paragraph, then confirm it by template matching.

The classifier is a multinomial logistic regression on binary word unigram and bigram features. Each family is trained
on augmented copies of its notices, and the ``unknown`` class on background paragraphs sampled from the corpus.
"""

from __future__ import annotations

import random
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabpulse.llm import ragged
from cabpulse.llm.license_templates import (
    LICENSE_FAMILIES,
    UNKNOWN_NAMES,
    UNKNOWN_SENTENCES,
    LicenseFamily,
)
from cabpulse.llm.selection import bounded_sample
from cabpulse.llm.tables import select_id_and_text
from cabpulse.llm.tasks import replace_column, text_batch_slices
from cabpulse.llm.words import split_words

UNKNOWN = "unknown"
MAX_BACKGROUND_DOCS = 2000
MIN_PROBABILITY = 0.5
MIN_SIMILARITY = 0.75

_FINDINGS_SCHEMA = (
    "findings array<struct<paragraph int, start bigint, end bigint, family string, probability double, "
    "similarity double, confirmed boolean>>"
)
_BACKGROUND_CHARS = 4000
_EXAMPLES_PER_CLASS = 200
_ITERATIONS, _STEP, _RIDGE = 120, 0.2, 1e-5
# Minimum number of bigrams for a fragment of a long template, such as a single line, to confirm a finding.
_FRAGMENT_BIGRAMS = 8
# Lowercase ASCII letters, keep digits and non-ASCII bytes, and map everything else to a space.
_NORMALIZATION_TABLE = np.array(
    [
        byte if byte > 127 else ord(chr(byte).lower()) if chr(byte).isalnum() else 32
        for byte in range(256)
    ]
)


def _split_normalized_words(paragraphs: pa.Array) -> tuple[pa.StringArray, np.ndarray]:
    utf8, bounds = ragged.from_strings(paragraphs)
    return split_words(
        ragged.to_strings(_NORMALIZATION_TABLE.astype(np.uint8).take(utf8), bounds)
    )


def _to_word_lists(paragraphs: Sequence[str] | pa.Array) -> list[list[str]]:
    return ragged.to_lists(
        *_split_normalized_words(pa.array(paragraphs, pa.string()))
    ).to_pylist()


@dataclass(frozen=True)
class NgramFeatures:
    """Feature space with one column per word, one per bigram (a packed pair of word indices), and an intercept."""

    words: pa.StringArray
    bigrams: pa.Int64Array

    @classmethod
    def of(cls, texts: Sequence[str]) -> NgramFeatures:
        word_lists = _to_word_lists(texts)
        word_to_id = {
            word: index
            for index, word in enumerate(
                sorted({word for words in word_lists for word in words})
            )
        }
        bigrams = {
            word_to_id[first] << 32 | word_to_id[second]
            for words in word_lists
            for first, second in pairwise(words)
        }
        return cls(
            pa.array(list(word_to_id), pa.string()),
            pa.array(sorted(bigrams), pa.int64()),
        )

    @property
    def width(self) -> int:
        return len(self.words) + len(self.bigrams) + 1

    def present(self, paragraphs: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the binary feature matrix in CSR form: column indices and row bounds, one row per paragraph."""
        words, bounds = _split_normalized_words(paragraphs)
        word_ids = pc.index_in(words, self.words).fill_null(-1).to_numpy()
        positions = np.flatnonzero(word_ids >= 0)
        word_ids = word_ids[positions].astype(np.int64)
        rows = ragged.owners(bounds)[positions]
        adjacent = np.flatnonzero((np.diff(positions) == 1) & (np.diff(rows) == 0))
        bigram_ids = (
            pc.index_in(word_ids[adjacent] << 32 | word_ids[adjacent + 1], self.bigrams)
            .fill_null(-1)
            .to_numpy()
        )
        row_keys = np.arange(len(paragraphs) + 1) << 32
        cells = [
            rows << 32 | word_ids,
            (rows[adjacent] << 32 | len(self.words) + bigram_ids)[bigram_ids >= 0],
        ]
        cells = np.sort(np.concatenate([*cells, row_keys[:-1] | self.width - 1]))
        cells = cells[np.diff(cells, prepend=-1) > 0]
        return cells & 0xFFFFFFFF, np.searchsorted(cells, row_keys)


def _logits(weights: np.ndarray, columns: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    return np.column_stack(
        [
            np.add.reduceat(class_weights.take(columns), bounds[:-1])
            for class_weights in weights
        ]
    )


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


@dataclass(frozen=True)
class LicenseModel:
    """Calibrated licence classifier. Row 0 of ``weights`` is ``unknown``; the rest follow the order of ``families``."""

    families: Mapping[str, LicenseFamily]
    features: NgramFeatures
    weights: np.ndarray

    def probabilities(self, paragraphs: pa.Array) -> np.ndarray:
        return _softmax(_logits(self.weights, *self.features.present(paragraphs)))

    def similarity(self, words: list[str], family: str) -> float:
        """Return the highest bigram containment, in either direction, between a paragraph and a family's templates."""
        bigrams = set(pairwise(words))
        effective_size = max(len(bigrams), _FRAGMENT_BIGRAMS)
        return max(
            len(bigrams & template) / min(len(template), effective_size)
            for template in self._templates[family]
        )

    def scan(
        self,
        texts: pa.Array,
        separator: str,
        min_probability: float,
        min_similarity: float,
    ) -> pa.ListArray:
        paragraph_lists = pc.split_pattern(texts, separator)
        paragraphs = paragraph_lists.values
        bounds = paragraph_lists.offsets.to_numpy()
        predictions = np.empty(len(paragraphs), np.int64)
        probability = np.empty(len(paragraphs))
        for batch_slice in text_batch_slices(paragraphs):
            family_probs = self.probabilities(paragraphs[batch_slice])[:, 1:]
            predictions[batch_slice], probability[batch_slice] = family_probs.argmax(
                axis=1
            ), family_probs.max(axis=1)
        matches = np.flatnonzero(probability >= min_probability)
        family = pa.array(list(self.families)).take(predictions[matches])
        similarity = np.array(
            list(
                map(
                    self.similarity,
                    _to_word_lists(paragraphs.take(matches)),
                    family.to_pylist(),
                )
            )
        )
        first_paragraph = bounds[ragged.owners(bounds)[matches]]
        lengths = pc.utf8_length(paragraphs).to_numpy()
        starts = ragged.lengths_to_bounds(lengths + len(separator))
        findings = {
            "paragraph": matches - first_paragraph,
            "start": starts[matches] - starts[first_paragraph],
            "end": starts[matches] - starts[first_paragraph] + lengths[matches],
            "family": family,
            "probability": probability[matches],
            "similarity": similarity,
            "confirmed": similarity >= min_similarity,
        }
        return ragged.to_lists(
            pa.record_batch(findings).to_struct_array(),
            np.searchsorted(matches, bounds),
        )

    @cached_property
    def _templates(self) -> dict[str, list[set[tuple[str, str]]]]:
        return {
            name: [
                set(pairwise(words))
                for words in _to_word_lists(family.templates())
                if len(words) > 1
            ]
            for name, family in self.families.items()
        }


def scan_licenses(
    docs: DataFrame,
    model: LicenseModel,
    separator: str = "\n",
    min_probability: float = MIN_PROBABILITY,
    min_similarity: float = MIN_SIMILARITY,
) -> DataFrame:
    """Return ``doc_id``, ``findings`` and ``licenses`` (sorted confirmed families) for each row, without a shuffle.

    Each text is split into paragraphs on ``separator``. A paragraph yields a finding if a family reaches
    ``min_probability``, and is otherwise unknown. A finding holds the ``paragraph`` index, its ``start`` and exclusive
    ``end`` in code points (all zero-based), the ``family``, its ``probability``, the ``similarity`` to the family's
    closest template, and a ``confirmed`` flag. A paragraph gets at most one family; ties go to the first one listed.

    Null and empty texts have no findings, and long texts are not truncated. Duplicate rows and null ids are preserved,
    other columns are dropped, and empty input produces empty output.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    scanned = replace_column(
        select_id_and_text(docs),
        "text",
        lambda batch: [
            broadcast_model.value.scan(
                batch["text"], separator, min_probability, min_similarity
            )
        ],
        _FINDINGS_SCHEMA,
    )
    confirmed = F.filter("findings", lambda finding: finding.confirmed)
    return scanned.withColumn(
        "licenses", F.sort_array(F.array_distinct(confirmed.family))
    )


def fit_license_model(
    docs: DataFrame,
    families: Mapping[str, LicenseFamily] = LICENSE_FAMILIES,
    max_background: int = MAX_BACKGROUND_DOCS,
) -> LicenseModel:
    """Train the classifier on the families' notices and one line from each of up to ``max_background`` documents.

    Background lines are labelled ``unknown``; any that resemble a template are excluded. 20% of all examples are held
    out to calibrate the probabilities.
    """
    lines = F.split("text", "\n")
    line = F.get(lines, F.pmod(F.hash("doc_id"), F.size(lines))).alias("line")
    sample = bounded_sample(select_id_and_text(docs), "doc_id", max_background).select(
        line
    )
    background = sorted(
        sample.filter(F.length("line") <= _BACKGROUND_CHARS)
        .toArrow()["line"]
        .to_pylist()
    )
    unknown = LicenseFamily(UNKNOWN_NAMES, passages=UNKNOWN_SENTENCES)
    classes = [unknown, *families.values()]
    features = NgramFeatures.of(
        [text for family in classes for text in (*family.notices(), *family.passages)]
    )
    untrained = LicenseModel(
        dict(families), features, np.zeros((len(classes), features.width))
    )
    negatives = [
        text
        for text, words in zip(background, _to_word_lists(background))
        if all(untrained.similarity(words, name) < MIN_SIMILARITY for name in families)
    ]
    texts, labels = _build_training_examples(
        classes, negatives, features.words.to_pylist()
    )
    is_holdout = np.arange(len(labels)) % 5 == 0
    weights = _fit_softmax(
        *features.present(texts.filter(~is_holdout)),
        labels[~is_holdout],
        untrained.weights,
    )
    scale, shift = _calibrate(
        _logits(weights, *features.present(texts.filter(is_holdout))),
        labels[is_holdout],
    )
    weights *= scale
    weights[0, -1] += shift
    return LicenseModel(dict(families), features, weights)


def _build_training_examples(
    classes: Sequence[LicenseFamily], negatives: list[str], terms: list[str]
) -> tuple[pa.StringArray, np.ndarray]:
    """Build labelled examples from each class's notices, passages and excerpts, some padded with background text.

    Class 0 also gets the background text and random mixes of licence terms, so isolated keywords don't match as notices.
    """
    rng = random.Random(0)
    filler = [*negatives, "", "Copyright (c) 2020 the authors."]
    texts = filler + [
        " x ".join(rng.choices(terms, k=rng.randint(1, 12)))
        for _ in range(2 * len(terms))
    ]
    labels = [0] * len(texts)
    for label, family in enumerate(classes):
        notices = family.notices()
        for _ in range(_EXAMPLES_PER_CLASS):
            if notices and (not family.passages or rng.random() < 0.6):
                text = rng.choice(notices)
            else:
                words = rng.choice(family.passages).split()
                length = min(len(words), rng.choice((10, 15, len(words))))
                text = " ".join(words[rng.randint(0, len(words) - length) :][:length])
            before, after = (
                rng.choice(filler) if rng.random() < 0.3 else "" for _ in range(2)
            )
            texts.append(f"{before} {text} {after}")
            labels.append(label)
    return pa.array(texts), np.array(labels)


def _fit_softmax(
    columns: np.ndarray, bounds: np.ndarray, labels: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Minimise cross-entropy with a ridge penalty, using gradient descent with momentum."""
    rows = ragged.owners(bounds)
    velocity = np.zeros_like(weights)
    # Rare n-grams have little effect on the loss, so they get a higher learning rate.
    learning_rates = _STEP / np.sqrt(
        (np.bincount(columns, minlength=weights.shape[1]) + 10) / len(labels)
    )
    for _ in range(_ITERATIONS):
        errors = (
            _softmax(_logits(weights, columns, bounds)) - np.eye(len(weights))[labels]
        )
        gradient = np.array(
            [
                np.bincount(columns, error.take(rows), weights.shape[1])
                for error in errors.T.copy()
            ]
        )
        velocity = 0.9 * velocity - learning_rates * (
            gradient / len(labels) + _RIDGE * weights
        )
        weights = weights + velocity
    return weights


def _calibrate(logits: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Grid-search the logit scale and the ``unknown`` bias shift that minimise the loss on held-out examples.

    Targets are smoothed as in Platt scaling; otherwise separable examples would drive the scale to infinity.
    """
    one_hot = np.eye(logits.shape[1])
    smoothing = 1 / (np.bincount(labels)[labels, None] + 2)
    targets = (1 - smoothing) * one_hot[labels] + smoothing / len(one_hot)

    def loss(params: tuple[float, float]) -> float:
        scale, shift = params
        return -np.sum(
            targets * np.log(_softmax(scale * logits + shift * one_hot[0]) + 1e-300)
        )

    return min(product(np.geomspace(0.25, 4, 17), np.linspace(-3, 3, 13)), key=loss)
