"""Quality filters: count-based heuristics for short and repetitive texts, and a per-language perplexity band.

Texts above their language's band are gibberish or shuffled words; texts below it are too predictable to be prose. A
second, word-shape model detects menus and runs of punctuation, where the words vary but their shapes repeat.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabpulse.llm import ragged
from cabpulse.llm.blocks import EncodedTexts, block_words, coded_texts
from cabpulse.llm.kneser_ney import (
    PARTIAL_SCORES_SCHEMA,
    KneserNeyModel,
    fit_kneser_ney,
)
from cabpulse.llm.ngrams import language
from cabpulse.llm.selection import filter_by_row_keys
from cabpulse.llm.tables import select_id_and_text, sanitized_text
from cabpulse.llm.tasks import Columns, map_partitions, iter_rows
from cabpulse.llm.word_model import WordModel, fit_encoded_texts, fit_word_model
from cabpulse.llm.word_scores import text_digest
from cabpulse.llm.words import HASH_MULTIPLIER, EncodedWords, suffix_hashes
from cabpulse.operators.joins import as_lookup
from cabpulse.sources.scratch import scratch_table, short_lived_shuffles

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
# A language's band, as multiples of its median perplexity. Languages below MIN_BAND_DOCUMENTS get no band.
PERPLEXITY_BAND = (1 / 3, 3.0)
MIN_BAND_DOCUMENTS = 10
# A text counts as memorized if its perplexity is lower than its self-perplexity by at least this factor.
MEMORIZATION_RATIO = 4
# A few rare words can skew a short text's perplexity, so learned bands have a margin of this many standard errors.
STANDARD_ERRORS = 2

Bands = Mapping[str, tuple[float, float]]

_COUNTS_SCHEMA = "n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint"
_IS_SYMBOL = np.isin(np.arange(256), list(b"#*$%&|<>")).tobytes()
_WHITE_SPACE = " \t\n\v\f\r"


@dataclass(frozen=True)
class QualityModel:
    words: WordModel
    shapes: KneserNeyModel


def fit_quality_model(docs: DataFrame, for_itself: bool = False) -> QualityModel:
    """Fit the word and shape models on all texts. With ``for_itself``, the result must only score these same texts."""
    if not for_itself:
        return QualityModel(fit_word_model(docs), fit_kneser_ney(docs))
    with _encode_texts(select_id_and_text(docs, language().alias("lang"))) as encoded:
        return _fit_leave_one_out(encoded)


def _fit_leave_one_out(encoded: EncodedTexts) -> QualityModel:
    return QualityModel(
        fit_encoded_texts(encoded), fit_kneser_ney(encoded, for_itself=True)
    )


def evaluate_quality(
    docs: DataFrame, model: QualityModel | None = None, bands: Bands | None = None
) -> DataFrame:
    """Compute text counts, perplexities and the ``kept`` flag for each row of ``doc_id``, ``text`` and ``lang``.

    Words are delimited by ASCII whitespace. The counts are ``n_words``, ``word_chars`` (code points in words),
    ``n_symbols`` (any of ``#*$%&|<>``), ``n_dup_lines`` (non-blank lines that duplicate an earlier line) and
    ``n_repeat_words`` (words in a trigram that repeats within the text). ``base_failed`` flags texts with fewer than
    50 words, or with more than half of them repeated. The rest are ``kept`` if their ``perplexity`` is between
    ``band_low / margin`` and ``band_high * margin``, and their ``shape_perplexity`` is between ``shape_low`` and
    ``shape_high``. All bounds are inclusive.

    If no ``model`` is given, one is fitted on these documents and each ``perplexity`` is computed leave-one-out.
    ``bands`` overrides the perplexity bounds for specific languages, with a ``margin`` of 1 and no ``shape_high``. All
    other bounds are ``PERPLEXITY_BAND`` times the median over the language's texts that pass the count heuristics and
    are not memorized, provided there are enough of them.

    Duplicates make a text predictable, but are left to deduplication. A text may therefore fall below ``band_low`` if
    its ``unigram_perplexity`` does not and is at least ``MEMORIZATION_RATIO`` times its ``perplexity``. It may fall
    below ``shape_low`` only if either model has memorized it and its ``own_shape_perplexity``, which measures diversity
    within the text, reaches that bound.

    Null and empty texts have no words and fail. Long texts are not truncated. A null ``lang`` is treated as "".
    Duplicate rows and null ids are preserved, other columns are dropped, and empty input produces empty output.
    """
    return _apply_quality_rules(
        select_id_and_text(docs, language().alias("lang")), model, bands or {}
    )


def drop_low_quality(
    docs: DataFrame, model: QualityModel | None = None, bands: Bands | None = None
) -> DataFrame:
    """Return the rows that pass ``evaluate_quality``, with all columns. Rows sharing an id are evaluated separately."""
    content_hash = F.xxhash64(sanitized_text(), language())
    texts = select_id_and_text(
        docs, language().alias("lang"), content_hash.alias("content")
    )
    return filter_by_row_keys(
        docs,
        content_hash,
        _apply_quality_rules(texts, model, bands or {}).filter("not kept"),
        "anti",
    )


def _apply_quality_rules(
    texts: DataFrame, model: QualityModel | None, bands: Bands
) -> DataFrame:
    with short_lived_shuffles(texts.sparkSession):
        scored = _score_texts(texts, model)
    word_bands = _compute_bands(scored, "perplexity", bands)
    shape_bands = _compute_bands(scored, "shape_perplexity", {}).toDF(
        "lang", "shape_low", "shape_high"
    )
    with_bands = scored.join(
        as_lookup(word_bands.join(shape_bands, "lang", "full")), "lang", "left"
    )
    uses_learned_band = ~F.col("lang").isin(list(bands))
    with_bands = with_bands.withColumn(
        "shape_high", F.when(uses_learned_band, F.col("shape_high"))
    )
    margin = F.when(
        uses_learned_band, F.exp(STANDARD_ERRORS * F.col("log_error"))
    ).otherwise(1.0)
    perplexity = F.col("perplexity")
    unigram_perplexity = F.col("unigram_perplexity")
    low = F.col("band_low")
    is_duplicate = (MEMORIZATION_RATIO * perplexity <= unigram_perplexity) & (
        unigram_perplexity >= low
    )
    is_word_outlier = (perplexity < low / margin) & ~is_duplicate | (
        perplexity > F.col("band_high") * margin
    )
    shape_perplexity = F.col("shape_perplexity")
    shape_diversity = F.col("own_shape_perplexity")
    is_duplicate_prose = (
        _is_memorized("perplexity") | _is_memorized("shape_perplexity")
    ) & (shape_diversity >= F.col("shape_low"))
    is_shape_outlier = (shape_perplexity < F.col("shape_low")) & ~is_duplicate_prose | (
        shape_perplexity > F.col("shape_high")
    )
    passes_filters = ~F.col("base_failed") & ~F.coalesce(
        is_word_outlier | is_shape_outlier, F.lit(False)
    )
    band_cols = (
        "band_low",
        "band_high",
        margin.alias("margin"),
        "shape_low",
        "shape_high",
    )
    return with_bands.select(
        *scored.drop("log_error").columns, *band_cols, passes_filters.alias("kept")
    )


def _is_memorized(score_col: str) -> Column:
    return MEMORIZATION_RATIO * F.col(score_col) <= F.col(f"own_{score_col}")


def _encode_texts(texts: DataFrame) -> AbstractContextManager[EncodedTexts]:
    """Split the texts into words once, storing the other columns, text counts and digest as per-text metadata."""
    passthrough_schema = texts.drop("text").schema

    def build_metadata(batch: pa.RecordBatch, words: EncodedWords) -> Columns:
        return [
            *batch.select(passthrough_schema.names).columns,
            *compute_text_counts(batch["text"], words),
            batch["digest"],
        ]

    return coded_texts(
        texts.select("*", text_digest()),
        build_metadata,
        f"{passthrough_schema.toDDL()}, {_COUNTS_SCHEMA}, digest binary",
    )


def _with_shape_scores(encoded: EncodedTexts, shape_model: KneserNeyModel) -> DataFrame:
    """Return each text's metadata and its two shape scores. The result stays valid after the blocks are released."""
    resident_model = shape_model.resident
    blocks = encoded.blocks().select("facts", "langs", "words")

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for block in iter_rows(batches):
            yield [
                *block["facts"][0].values.flatten(),
                *resident_model.value.partial_scores(*block_words(block)),
            ]

    schema = (
        f"{blocks.select(F.inline('facts')).schema.toDDL()}, {PARTIAL_SCORES_SCHEMA}"
    )
    return shape_model.finish(map_partitions(blocks, score_partition, schema))


def _score_texts(texts: DataFrame, model: QualityModel | None) -> DataFrame:
    with _encode_texts(texts) as encoded:
        model = model or _fit_leave_one_out(encoded)
        scored = _with_shape_scores(encoded, model.shapes)
    scored = model.words.add_scores(scored, texts)
    is_repetitive = 100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col(
        "n_words"
    )
    rounded = scored.withColumns(
        {name: F.round(name, 6) for name, dtype in scored.dtypes if dtype == "double"}
    )
    return scratch_table(
        rounded.withColumn(
            "base_failed", (F.col("n_words") < MIN_WORDS) | is_repetitive
        )
    )


def _compute_bands(scored: DataFrame, score_col: str, overrides: Bands) -> DataFrame:
    eligible = scored.filter(~F.col("base_failed") & ~_is_memorized(score_col))
    # Log-scale buckets of 1% limit each language to a few hundred distinct values, regardless of corpus size.
    histogram = eligible.groupBy(
        "lang", F.round(F.log(score_col), 2).alias("step")
    ).count()
    medians = histogram.groupBy("lang").agg(
        F.exp(F.percentile("step", 0.5, F.col("count"))).alias("median"),
        F.sum("count").alias("documents"),
    )
    low, high = (F.round(factor * F.col("median"), 6) for factor in PERPLEXITY_BAND)
    learned_bands = medians.filter(
        (F.col("documents") >= MIN_BAND_DOCUMENTS)
        & ~F.col("lang").isin(list(overrides))
    )
    learned_bands = learned_bands.select(
        "lang", low.alias("band_low"), high.alias("band_high")
    )
    if not overrides:
        return learned_bands
    override_rows = [
        (lang, float(low), float(high)) for lang, (low, high) in overrides.items()
    ]
    return learned_bands.union(
        scored.sparkSession.createDataFrame(override_rows, learned_bands.schema)
    )


def compute_text_counts(texts: pa.Array, words: EncodedWords) -> Columns:
    """Compute the five count columns of ``evaluate_quality`` for one slice of texts."""
    utf8, bounds = ragged.from_strings(texts)
    is_symbol = np.frombuffer(utf8.tobytes().translate(_IS_SYMBOL), bool)
    return [
        np.diff(words.bounds),
        words.total(pc.utf8_length(words.distinct)),
        np.diff(np.searchsorted(np.flatnonzero(is_symbol), bounds)),
        _count_duplicate_lines(texts),
        _count_repeated_words(words),
    ]


def _count_duplicate_lines(texts: pa.Array) -> np.ndarray:
    lines = pc.split_pattern(texts, "\n")
    is_nonblank = (
        pc.binary_length(pc.ascii_trim(lines.values, _WHITE_SPACE)).to_numpy() > 0
    )
    encoded = EncodedWords.coded(
        lines.values.filter(is_nonblank),
        ragged.lengths_to_bounds(is_nonblank)[lines.offsets.to_numpy()],
    )
    doc_idx, _, occurrences = encoded.frequencies()
    return np.bincount(doc_idx, occurrences - 1, len(texts)).astype(np.int64)


def _count_repeated_words(words: EncodedWords) -> np.ndarray:
    """Count the words in each text that are covered by a repeated trigram.

    Trigrams are grouped by sorting their hashes. A group is a repeat if all its members share the same text and word
    codes; otherwise it falls back to an exact comparison.
    """
    hashes = words.owners[:-2] * HASH_MULTIPLIER
    word_hashes = suffix_hashes(words.distinct).take(words.codes)
    for offset in range(3):
        hashes += word_hashes[offset : len(hashes) + offset]
        hashes *= HASH_MULTIPLIER
    packed, position_mask = ragged.sort_with_positions(hashes)
    hashes = np.bitwise_or(packed, position_mask, out=hashes)
    pairs = np.flatnonzero(hashes[1:] == hashes[:-1])
    left = packed.take(pairs) & position_mask
    right = packed.take(pairs + 1) & position_mask
    hashes = hashes.take(pairs)
    is_match = words.owners.take(left) == words.owners.take(right + 2)
    for offset in range(3):
        is_match &= words.codes.take(left + offset) == words.codes.take(right + offset)
    has_collision = np.isin(hashes, hashes[~is_match])
    confirmed = _find_repeated_windows(
        words, np.union1d(left[has_collision], right[has_collision])
    )
    repeat_starts = np.concatenate(
        [left[~has_collision], right[~has_collision], confirmed]
    )
    is_covered = np.zeros(len(words.codes), bool)
    for offset in range(3):
        is_covered[repeat_starts + offset] = True
    return np.diff(np.searchsorted(np.flatnonzero(is_covered), words.bounds))


def _find_repeated_windows(words: EncodedWords, starts: np.ndarray) -> np.ndarray:
    """Filter ``starts`` to the trigrams that repeat within a text, extending matching prefixes one word at a time."""
    starts = starts[words.owners[starts] == words.owners[starts + 2]]
    prefix_ids = words.owners[starts]
    for offset in range(3):
        word_ids = (
            words.distinct.take(words.codes[starts + offset])
            .dictionary_encode()
            .indices.to_numpy()
        )
        prefix_ids = (
            pa.array(prefix_ids << 32 | word_ids).dictionary_encode().indices.to_numpy()
        )
        is_repeated = np.bincount(prefix_ids)[prefix_ids] > 1
        starts = starts[is_repeated]
        prefix_ids = prefix_ids[is_repeated].astype(np.int64)
    return starts
