"""Text deobfuscation with a noisy-channel model.

Words can be obfuscated with homoglyphs ("h3llo"), inserted separators ("h e l l o", "h.e.l.l.o") or elongation
("hellooo"). Each character therefore has a few candidate decodings, each with a cost, and a word's candidates form
a lattice. Viterbi decoding finds the most likely path given those costs and a character language model fitted on
the whole corpus. Restored text is lowercase, with punctuation replaced by spaces.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabpulse.llm import ragged
from cabpulse.llm.tables import sanitized_text
from cabpulse.llm.tasks import Columns, map_partitions, replace_column, iter_slices
from cabpulse.llm.words import WordCache, EncodedWords, split_words

# Leetspeak digits and symbols, mapped to the letters they can represent.
HOMOGLYPHS = {
    "0": "o",
    "1": "il",
    "2": "z",
    "3": "e",
    "4": "a",
    "5": "s",
    "6": "gb",
    "7": "t",
    "8": "b",
    "9": "g",
    "@": "a",
    "$": "s",
    "!": "il",
    "|": "il",
    "+": "t",
    "(": "c",
    "€": "e",
}

# Channel costs, as negative log probabilities.
_LOOK_ALIKE, _MISPLACED = 2.5, 6.0
_STRETCHED, _DOUBLED = 0.3, 5.0
_SPACED, _SPLIT = 0.3, 5.0

_ORDER = 4
# Model symbols are 5 bits wide: 0 is end of word, 1 to 26 are a to z ignoring accents, and 27 is any other letter.
_BITS, _OTHER_LETTER = 5, 27
_NUM_STATES = 1 << _BITS * (_ORDER - 1)
_SPACE, _DROPPED = 0x20, 0
_PUNCTUATION = ".,;:!?\"'()"
_FRAGMENT_CHARS = 2
_STEPS_PER_BLOCK = 128
_CHARS_PER_BATCH = 250_000


@dataclass(frozen=True)
class _Alphabet:
    """Lookup tables from code point to model symbol, literal decoding and up to two letters it can represent."""

    symbol: np.ndarray
    plain: np.ndarray
    letters: np.ndarray


@cache
def _build_alphabet() -> _Alphabet:
    symbols = np.zeros(1 << 16, np.int64)
    literals = np.full(1 << 16, _SPACE, np.uint16)
    for code_point, char in enumerate(map(chr, range(1 << 16))):
        if unicodedata.category(char)[0] in "LM":
            base = unicodedata.normalize("NFD", char)[0]
            symbols[code_point] = (
                ord(base) - ord("a") + 1 if "a" <= base <= "z" else _OTHER_LETTER
            )
        if symbols[code_point] or char.isdigit():
            literals[code_point] = code_point
    letters = np.zeros((1 << 16, 2), np.uint16)
    for char, candidates in HOMOGLYPHS.items():
        letters[ord(char), : len(candidates)] = [ord(letter) for letter in candidates]
    return _Alphabet(symbols, literals, letters)


def _to_code_points(words: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the code points and bounds of the NFKC-normalized, lowercased words, each followed by a space.

    Characters outside the Basic Multilingual Plane, such as emoji, become U+FFFF.
    """
    lines = (
        ragged.from_strings(pc.binary_join_element_wise(words, "", "\n"))[0]
        .tobytes()
        .decode()
    )
    code_points = np.frombuffer(
        unicodedata.normalize("NFKC", lines).lower().encode("utf-32-le"), "<u4"
    )
    code_points = np.minimum(code_points, 0xFFFF).astype(np.uint16)
    ends = np.flatnonzero(code_points == ord("\n"))
    code_points[ends] = _SPACE
    return code_points, np.append(0, ends + 1)


def split_lattice_units(texts: pa.Array) -> EncodedWords:
    """Split texts into decoding units: words, or runs of 1-2 character fragments that may be a spaced-out word."""
    words, bounds = split_words(texts)
    is_fragment = (
        pc.utf8_length(pc.ascii_trim(words, _PUNCTUATION)).to_numpy() <= _FRAGMENT_CHARS
    )
    is_unit_start = np.ones(len(words) + 1, bool)
    is_unit_start[1:-1] = ~(is_fragment[1:] & is_fragment[:-1])
    is_unit_start[bounds] = True
    starts = np.flatnonzero(is_unit_start)
    return EncodedWords.coded(
        pc.binary_join(ragged.to_lists(words, starts), " "),
        np.searchsorted(starts, bounds),
    )


class CharacterModel:
    """Character 4-gram model with Witten-Bell smoothing that predicts the next letter or the end of the word."""

    def __init__(self, counts: np.ndarray):
        num_symbols = 1 << _BITS
        probs = np.full((1, num_symbols), 1 / num_symbols)
        for context_length in range(_ORDER):
            ngram_counts = counts.reshape(
                -1, num_symbols**context_length, num_symbols
            ).sum(axis=0)
            num_successors = np.maximum(
                np.count_nonzero(ngram_counts, axis=1, keepdims=True), 1
            )
            backoff_probs = np.tile(probs, (len(ngram_counts) // len(probs), 1))
            probs = (ngram_counts + num_successors * backoff_probs) / (
                ngram_counts.sum(axis=1, keepdims=True) + num_successors
            )
        self.log_probability = np.log(probs).astype(np.float32).ravel()
        self._readings = WordCache(pa.string())

    def restore(self, texts: pa.Array) -> pa.StringArray:
        units = split_lattice_units(texts)
        restored = ragged.to_lists(
            self._readings.apply(self.decode, units.distinct).take(units.codes),
            units.bounds,
        )
        return pc.binary_join(
            ragged.to_lists(*split_words(pc.binary_join(restored, ""))), " "
        )

    def decode(self, units: pa.StringArray) -> pa.StringArray:
        """Return the most likely decoding of each whole unit, regardless of length, with a space after every word."""
        code_points, bounds = _to_code_points(units)
        decoded = np.empty_like(code_points)
        for batch_slice in ragged.batch_slices(np.diff(bounds), _CHARS_PER_BATCH):
            batch_bounds = bounds[batch_slice.start : batch_slice.stop + 1]
            decoded[batch_bounds[0] : batch_bounds[-1]] = self._viterbi(
                code_points[batch_bounds[0] : batch_bounds[-1]],
                batch_bounds - batch_bounds[0],
            )
        keep_mask = decoded != _DROPPED
        utf8 = np.frombuffer(
            decoded[keep_mask].astype("<u2").tobytes().decode("utf-16-le").encode(),
            np.uint8,
        )
        byte_lengths = (
            keep_mask.astype(np.uint8) + (decoded >= 0x80) + (decoded >= 0x800)
        )
        return ragged.to_strings(utf8, ragged.lengths_to_bounds(byte_lengths)[bounds])

    def _viterbi(self, code_points: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Return the best candidate for each character, decoding all ambiguous lattices in lockstep."""
        candidates, costs = get_channel_candidates(code_points, bounds)
        is_valid = np.isfinite(costs)
        decoded = candidates[:, 0].copy()
        ambiguous_units = np.flatnonzero(
            ragged.segment_sums(is_valid[:, 1:].any(axis=1), bounds)
        )
        pos = bounds[ambiguous_units]
        end = bounds[ambiguous_units + 1]
        state = np.zeros(len(pos), np.int64)
        score = np.zeros(len(pos))
        path = np.arange(len(pos))
        history = _DecodingHistory()
        while len(pos):
            source, choice = np.nonzero(is_valid[pos])
            pos = pos[source]
            end = end[source]
            prev_state = state[source]
            char = candidates[pos, choice]
            symbol = _build_alphabet().symbol[char]
            ngram = prev_state << _BITS | symbol
            is_epsilon = (char == _DROPPED) | (ngram == 0)
            score = (
                score[source]
                - costs[pos, choice]
                + np.where(is_epsilon, 0, self.log_probability[ngram])
            )
            state = np.where(
                char == _DROPPED,
                prev_state,
                np.where(symbol == 0, 0, ngram % _NUM_STATES),
            )
            state[pos + 1 == end] = 0
            best_indices = _argmax_by_key(pos * _NUM_STATES + state, score)
            pos = pos[best_indices]
            end = end[best_indices]
            state = state[best_indices]
            score = score[best_indices]
            history.append(
                (
                    pos,
                    char[best_indices],
                    path[source[best_indices]],
                    np.flatnonzero(pos + 1 == end),
                )
            )
            path = np.flatnonzero(pos + 1 < end)
            pos = pos[path] + 1
            end = end[path]
            state = state[path]
            score = score[path]
        for positions, char, backpointers, finished in reversed(history):
            path = np.concatenate([path, finished])
            decoded[positions[path]] = char[path]
            path = backpointers[path]
        return decoded


class _DecodingHistory:
    """Per-step arrays for the Viterbi traceback, concatenated in blocks because long units produce many tiny arrays."""

    def __init__(self):
        self._blocks, self._recent = [], []

    def append(self, step: tuple[np.ndarray, ...]) -> None:
        self._recent.append(step)
        if len(self._recent) == _STEPS_PER_BLOCK:
            columns = zip(*self._recent)
            self._blocks.append(
                [
                    (np.concatenate(arrays), np.cumsum([*map(len, arrays[:-1])]))
                    for arrays in columns
                ]
            )
            self._recent = []

    def __reversed__(self) -> Iterator[tuple[np.ndarray, ...]]:
        yield from reversed(self._recent)
        for block in reversed(self._blocks):
            yield from zip(
                *(reversed(np.split(values, offsets)) for values, offsets in block)
            )


def _argmax_by_key(keys: np.ndarray, scores: np.ndarray) -> np.ndarray:
    """Return the index of the highest score for each key, breaking ties by first occurrence."""
    order = np.argsort(keys, kind="stable")
    group_starts = np.flatnonzero(np.diff(keys[order], prepend=-1))
    max_scores = np.repeat(
        np.maximum.reduceat(scores[order], group_starts),
        np.diff(group_starts, append=len(keys)),
    )
    max_indices = order[scores[order] == max_scores]
    return max_indices[np.diff(keys[max_indices], prepend=-1) != 0]


def get_channel_candidates(
    code_points: np.ndarray, bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return four candidates per character and their costs: the literal, two letter substitutions and deletion."""
    alphabet = _build_alphabet()
    unit_ids = ragged.owners(bounds)
    pos = np.arange(len(code_points))
    is_letter = alphabet.symbol[code_points] > 0
    start = bounds[unit_ids]
    stop = bounds[unit_ids + 1]

    def shift_mask(mask: np.ndarray, offset: int) -> np.ndarray:
        return np.roll(mask, -offset) & (pos + offset >= start) & (pos + offset < stop)

    candidates = np.column_stack(
        [
            alphabet.plain[code_points],
            alphabet.letters[code_points],
            np.full_like(code_points, _DROPPED),
        ]
    )
    costs = np.where(candidates > 0, np.float32(_LOOK_ALIKE), np.float32(np.inf))
    is_homoglyph = candidates[:, 1] > 0
    is_non_alnum = candidates[:, 0] == _SPACE
    # A digit among letters, or a symbol before them, is more likely a homoglyph than a literal. Numbers are preserved.
    letters_before = ragged.lengths_to_bounds(is_letter)
    costs[:, 0] = _MISPLACED * (
        is_homoglyph
        & (letters_before[stop] > letters_before[np.where(is_non_alnum, pos, start)])
    )

    is_word_char = is_letter | is_homoglyph
    is_repeat = is_word_char & (code_points == np.roll(code_points, 1)) & (pos > start)
    costs[is_repeat, 3] = np.where(
        shift_mask(is_repeat, -1) | shift_mask(is_repeat, 1), _STRETCHED, _DOUBLED
    )[is_repeat]
    word_chars_before = ragged.lengths_to_bounds(is_word_char)
    is_inside_word = (word_chars_before[start] < word_chars_before[pos]) & (
        word_chars_before[pos] < word_chars_before[stop]
    )
    is_separator = is_non_alnum & ~is_homoglyph & is_inside_word
    costs[is_separator, 3] = np.where(
        shift_mask(is_word_char, -2) | shift_mask(is_word_char, 2), _SPLIT, _SPACED
    )[is_separator]
    return candidates, costs


def fit_character_model(docs: DataFrame) -> CharacterModel:
    """Fit the model on the character n-grams of all purely alphabetic words (at most 2^20 distinct n-grams)."""

    def count_partition_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        counts = np.zeros(_NUM_STATES << _BITS, np.int64)
        for batch in iter_slices(batches):
            counts += _count_char_ngrams(EncodedWords.of(batch["text"]))
        yield [np.flatnonzero(counts), counts[counts > 0]]

    partial_counts_df = map_partitions(
        docs.select(sanitized_text().alias("text")),
        count_partition_ngrams,
        "gram int, n bigint",
    )
    totals = partial_counts_df.groupBy("gram").agg(F.sum("n").alias("n")).toArrow()
    return CharacterModel(
        np.bincount(
            totals["gram"].to_numpy(), totals["n"].to_numpy(), _NUM_STATES << _BITS
        )
    )


def _count_char_ngrams(words: EncodedWords) -> np.ndarray:
    trimmed = pc.ascii_trim(words.distinct, _PUNCTUATION)
    is_alpha = pc.utf8_is_alpha(trimmed).to_numpy(zero_copy_only=False)
    code_points, bounds = _to_code_points(trimmed.filter(is_alpha))
    symbols = _build_alphabet().symbol[code_points].astype(np.int32)
    ngrams = symbols.copy()
    in_same_word = np.ones(len(symbols), bool)
    for lag in range(1, _ORDER):
        prev_symbols = np.roll(symbols, lag)
        in_same_word &= prev_symbols > 0
        ngrams |= prev_symbols * in_same_word << _BITS * lag
    frequencies = np.repeat(np.bincount(words.codes)[is_alpha], np.diff(bounds))
    return np.bincount(ngrams, frequencies, _NUM_STATES << _BITS).astype(np.int64)


def restore_texts(docs: DataFrame, model: CharacterModel) -> DataFrame:
    """Deobfuscate the ``text`` column. Null texts become empty, and all other columns pass through unchanged."""
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    sanitized_df = docs.withColumn("text", sanitized_text())
    return replace_column(
        sanitized_df,
        "text",
        lambda batch: [broadcast_model.value.restore(batch["text"])],
        "text string",
    )
