"""Word-shape trigrams, packed into 64-bit keys, that retain only each language's most frequent words.

A key stores the language in its high bits, followed by three 14-bit symbols with the most recent in the lowest bits.
Shorter n-grams are zero-padded. An out-of-vocabulary word is replaced by its shape: the classes of its first and last
characters. Menus, tables and runs of punctuation thus reduce to a few repeated symbols, while prose stays varied.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import starmap

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabpulse.llm import ragged
from cabpulse.llm.blocks import iter_word_slices
from cabpulse.llm.tasks import Columns, map_partitions
from cabpulse.llm.words import EncodedWords
from cabpulse.operators.joins import as_lookup
from cabpulse.sources.scratch import scratch_scope, scratch_table

ORDER = 3
SYMBOL_BITS = 14
NUM_SYMBOLS = 1 << SYMBOL_BITS
LANGUAGE_SHIFT = ORDER * SYMBOL_BITS
MIN_RELATIVE_FREQUENCY = 2e-4

_MIN_COUNT = 5
_MAX_WORD_BYTES = 64
_MAX_WORDS = 4_000_000
# Byte classes: lowercase or non-ASCII, uppercase, digit, sentence terminator, clause separator; the rest share a class.
_CHAR_CLASSES = (
    bytes([*range(97, 123), *range(128, 256)]),
    bytes(range(65, 91)),
    b"0123456789",
    b".?",
    b",;:",
)
_BYTE_TO_CHAR_CLASS = np.array(
    [
        next(
            (n for n, members in enumerate(_CHAR_CLASSES) if byte in members),
            len(_CHAR_CLASSES),
        )
        for byte in range(256)
    ]
)
_BEGIN, _END, _FIRST_SHAPE = 1, 2, 3
_FIRST_WORD_SYMBOL = _FIRST_SHAPE + (len(_CHAR_CLASSES) + 1) ** 2


def language() -> Column:
    """Return the ``lang`` column with nulls mapped to the empty string, which is treated as a separate language."""
    return F.coalesce(F.col("lang").cast("string"), F.lit(""))


def suffix_mask(order: int) -> int:
    """Return the bitmask that keeps a key's language and its last ``order`` symbols."""
    return -(1 << LANGUAGE_SHIFT) | (1 << order * SYMBOL_BITS) - 1


@dataclass(frozen=True)
class Vocabulary:
    """Per-language vocabulary. ``entries`` holds sorted, packed pairs of (1-based language id, index in ``words``)."""

    languages: pa.StringArray
    words: pa.StringArray
    entries: np.ndarray
    corpus_words: int

    def trigrams(
        self, words: EncodedWords, langs: pa.Array
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return one trigram key per word and per end-of-text marker, along with the bounds of each text's keys."""
        lang_ids = (
            pc.index_in(langs, self.languages).fill_null(-1).to_numpy().astype(np.int64)
            + 1
        )
        symbols = np.insert(self._symbols(words, lang_ids), words.bounds[1:], _END)
        bounds = words.bounds + np.arange(len(words.bounds))
        keys = np.repeat(lang_ids << LANGUAGE_SHIFT, np.diff(bounds))
        prev_symbols = symbols
        keys |= symbols
        for lag in range(1, ORDER):
            prev_symbols = np.roll(prev_symbols, 1)
            prev_symbols[bounds[:-1]] = _BEGIN
            keys |= np.left_shift(prev_symbols, lag * SYMBOL_BITS, dtype=np.int64)
        return keys, bounds

    def _symbols(self, words: EncodedWords, lang_ids: np.ndarray) -> np.ndarray:
        utf8, bounds = ragged.from_strings(words.distinct)
        first_class, last_class = (
            _BYTE_TO_CHAR_CLASS.take(utf8.take(idx))
            for idx in (bounds[:-1], bounds[1:] - 1)
        )
        pair_codes, word_codes, lang_ids = words.apart(lang_ids)
        symbols = (
            (_FIRST_SHAPE + first_class * (len(_CHAR_CLASSES) + 1) + last_class)
            .astype(np.int16)
            .take(word_codes)
        )
        word_ids = (
            pc.index_in(words.distinct, self.words)
            .fill_null(-1)
            .to_numpy()
            .take(word_codes)
        )
        known_idx = np.flatnonzero(word_ids >= 0)
        pairs = lang_ids[known_idx] << 32 | word_ids[known_idx]
        entry_idx = np.searchsorted(self.entries, pairs)
        in_vocab = self.entries.take(entry_idx, mode="clip") == pairs
        symbols[known_idx[in_vocab]] = (
            _FIRST_WORD_SYMBOL
            + entry_idx[in_vocab]
            - np.searchsorted(self.entries, lang_ids[known_idx[in_vocab]] << 32)
        )
        return symbols.take(pair_codes)


@scratch_scope()
def count_vocabulary(
    texts: DataFrame, min_share: float = MIN_RELATIVE_FREQUENCY
) -> Vocabulary:
    """Build the exact vocabulary of words whose relative frequency in their language is at least ``min_share``.

    Each language has at most 1 / ``min_share`` such words. Two passes keep the long tail of rare words out of the
    shuffle. In the first, each slice emits only words that reach half the threshold locally, so totals are undercounted
    by less than the other half. The second computes exact counts for the candidates that could still reach the
    threshold. ``texts`` must have the schema that ``iter_word_slices`` expects.
    """
    if min_share * (NUM_SYMBOLS - _FIRST_WORD_SYMBOL) < 1:
        raise ValueError(
            f"min_share must be at least 1/{NUM_SYMBOLS - _FIRST_WORD_SYMBOL}"
        )
    approx_counts = _count_frequent_words(texts, min_share / 2, min_share / 2)
    candidates = texts.sparkSession.sparkContext.broadcast(
        _collect_word_counts(approx_counts)["word"].unique().cast(pa.string())
    )
    exact_counts = _count_frequent_words(texts, min_share, 0, candidates)
    table = _collect_word_counts(exact_counts.filter(F.col("n") >= _MIN_COUNT)).sort_by(
        [("lang", "ascending"), ("word", "ascending")]
    )
    candidates.destroy()
    langs, words = (
        table[name].combine_chunks().cast(pa.string()).dictionary_encode()
        for name in ("lang", "word")
    )
    entries = (
        langs.indices.to_numpy().astype(np.int64) + 1
    ) << 32 | words.indices.to_numpy()
    corpus_words = sum(table.filter(pc.field("word") == "")["n"].to_pylist())
    return Vocabulary(
        langs.dictionary, words.dictionary, np.sort(entries), corpus_words
    )


def _count_frequent_words(
    texts: DataFrame,
    min_share: float,
    min_slice_share: float,
    candidates: Broadcast[pa.StringArray] | None = None,
) -> DataFrame:
    """Return ``lang``, ``word`` and ``n`` for the words that reach ``min_share`` of their language.

    Each slice counts only words that reach ``min_slice_share`` locally, restricted to ``candidates`` if given.
    """

    def count_slice(words: EncodedWords, langs: pa.Array) -> Columns:
        langs = langs.dictionary_encode()
        text_lengths = np.diff(words.bounds)
        lang_ids = langs.indices.to_numpy()
        totals = np.bincount(lang_ids, text_lengths).astype(np.int64)
        pair_codes, word_codes, lang_ids = words.apart(lang_ids)
        counts = np.bincount(pair_codes, minlength=len(word_codes))
        is_eligible = pc.binary_length(words.distinct).to_numpy() <= _MAX_WORD_BYTES
        if candidates is not None:
            is_eligible &= pc.is_in(words.distinct, candidates.value).to_numpy(
                zero_copy_only=False
            )
        selected = np.flatnonzero(
            (counts / totals.take(lang_ids) >= min_slice_share)
            & is_eligible.take(word_codes)
        )
        # The empty string is a sentinel word that holds each language's total count.
        return [
            pa.concat_arrays(
                [langs.dictionary.take(lang_ids[selected]), langs.dictionary]
            ),
            pa.concat_arrays(
                [words.distinct.take(word_codes[selected]), pa.repeat("", len(totals))]
            ),
            np.concatenate([counts[selected], totals]),
        ]

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        return starmap(count_slice, iter_word_slices(batches))

    partial_counts = map_partitions(
        texts, count_partition, "lang string, word string, n bigint"
    )
    counts = scratch_table(
        partial_counts.groupBy("lang", "word").agg(F.sum("n").alias("n"))
    )
    totals = as_lookup(
        counts.filter("word = ''").select("lang", F.col("n").alias("total"))
    )
    return counts.join(totals, "lang").filter(F.col("n") >= min_share * F.col("total"))


def _collect_word_counts(word_counts: DataFrame) -> pa.Table:
    if word_counts.count() > _MAX_WORDS:
        raise ValueError(
            f"over {_MAX_WORDS} frequent words in all; check the lang column or raise min_share"
        )
    return word_counts.select("lang", "word", "n").toArrow()
