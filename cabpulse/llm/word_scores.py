"""Word trigram extraction for a batch of texts, and modified Kneser-Ney scoring from corpus-wide counts.

Words and n-grams are identified by 64-bit hashes. Each n-gram has a count ``n`` and two context statistics: ``total``,
the sum of the counts of its continuations, and ``freed``, the sum of their discounts. Storing counts lets a text's own
contribution be subtracted for leave-one-out scoring.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

from cabpulse.llm import ragged
from cabpulse.llm.ngrams import ORDER
from cabpulse.llm.tasks import Columns
from cabpulse.llm.words import EncodedWords

# Perplexity under the full model, the unigram model and the text's own word frequencies, followed by the
# standard error of the full model's log perplexity, which is a mean over the text's words.
SCORE_NAMES = ("perplexity", "unigram_perplexity", "own_perplexity", "log_error")
WORD_SCORES_SCHEMA = ", ".join(f"{name} double" for name in SCORE_NAMES)
# A key is rotated left by this many bits before it is XORed with the next word's hash.
ROTATION_BITS = 21

_BEGIN = np.uint64(0x243F6A8885A308D3)
_END = np.uint64(0x13198A2E03707344)
# Words of up to this many bytes use a vectorised hash, eight bytes at a time. Longer words are hashed individually.
_SHORT_WORD_BYTES = 32
_PREFIX_BYTE_MASKS = np.array(
    [(1 << 8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)
# Token positions scored per chunk, sized so that the arrays fit in the CPU cache.
_POSITIONS_PER_CHUNK = 1 << 14


def text_digest() -> Column:
    """Return the MD5 digest of ``text``. Together with the language, it is the join key for scores."""
    return F.unhex(F.md5("text")).alias("digest")


def _mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser in place. It is bijective, and every input bit affects every output bit."""
    for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        values ^= values >> shift
        values *= np.uint64(multiplier)
    values ^= values >> 31
    return values


def _rotate_bits(values: np.ndarray, steps: int) -> np.ndarray:
    rotated = values << steps * ROTATION_BITS
    rotated |= values >> 64 - steps * ROTATION_BITS
    return rotated


def hashes(strings: pa.Array) -> np.ndarray:
    utf8, bounds = ragged.from_strings(strings)
    starts, lengths = bounds[:-1], np.diff(bounds)
    byte_windows = np.ndarray(
        len(utf8) + 1, "<u8", np.append(utf8, np.zeros(8, np.uint8)), strides=(1,)
    )
    hash_values = (lengths + 1).view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    hash_values ^= byte_windows[starts] & _PREFIX_BYTE_MASKS.take(
        np.minimum(lengths, 8)
    )
    hash_values = _mix64(hash_values)
    pending = np.flatnonzero(lengths > 8)
    for offset in range(8, _SHORT_WORD_BYTES, 8):
        remaining_bytes = lengths.take(pending) - offset
        chunk = byte_windows[starts.take(pending) + offset] & _PREFIX_BYTE_MASKS.take(
            np.minimum(remaining_bytes, 8)
        )
        hash_values[pending] = _mix64(hash_values.take(pending) ^ chunk)
        pending = pending.compress(remaining_bytes > 8)
    long_strings = strings.take(pending).cast(pa.binary()).to_pylist()
    hash_values[pending] = np.fromiter(
        map(xxhash.xxh3_64_intdigest, long_strings), np.uint64, len(pending)
    )
    return hash_values


def language_hashes(langs: pa.Array) -> np.ndarray:
    return _mix64(hashes(langs))


def unigram_keys(
    word_hashes: np.ndarray, lang_indices: np.ndarray, lang_hashes: np.ndarray
) -> np.ndarray:
    """Return each word's language-specific key, followed by the end token and begin token keys of every language."""
    return np.concatenate(
        [
            word_hashes + lang_hashes.take(lang_indices),
            _END + lang_hashes,
            _BEGIN + lang_hashes,
        ]
    ).view(np.int64)


@dataclass(frozen=True)
class Trigrams:
    """The trigram ending at each position in a batch of texts. Every word and each text's end token has a position.

    ``unigrams`` holds the token hash at each position, followed by the begin token hash of each text.
    """

    bounds: np.ndarray
    langs: np.ndarray
    unigrams: np.ndarray

    @classmethod
    def of(cls, words: EncodedWords, langs: pa.Array) -> Trigrams:
        bounds = words.bounds + np.arange(len(words.bounds))
        lang_hashes = language_hashes(langs)
        unigrams = np.empty(bounds[-1] + len(lang_hashes), np.uint64)
        is_word = np.ones(bounds[-1], bool)
        tokens = unigrams[: bounds[-1]]
        end_positions = bounds[1:] - 1
        tokens[end_positions], is_word[end_positions] = _END, False
        tokens[is_word] = hashes(words.distinct).take(words.codes)
        # Salt with the language hash so that a word hashes differently in each language.
        tokens += np.repeat(lang_hashes, np.diff(bounds))
        unigrams[bounds[-1] :] = _BEGIN + lang_hashes
        return cls(bounds, lang_hashes, unigrams)

    @cached_property
    def words(self) -> list[np.ndarray]:
        words = [self.unigrams[: self.bounds[-1]]]
        begin_tokens = self.unigrams[self.bounds[-1] :]
        while len(words) < ORDER:
            words.insert(0, np.append(words[0], begin_tokens).take(self.contexts))
        return words

    @cached_property
    def owners(self) -> np.ndarray:
        return ragged.owners(self.bounds)

    def keys(self, start: int) -> np.ndarray:
        """Return the key of the trigram at each position, excluding its first ``start`` words.

        Every context except a text's first is also one of its lower-order n-grams. For the lower orders, the keys of
        those initial contexts are appended at the end.
        """
        tokens = self.unigrams
        num_positions = self.bounds[-1]
        lags = range(1, ORDER - start)
        if not lags:
            return tokens.view(np.int64)
        keys = tokens.copy()
        for offset in range(len(lags), num_positions, _POSITIONS_PER_CHUNK):
            chunk = keys[offset : min(offset + _POSITIONS_PER_CHUNK, num_positions)]
            for lag in lags:
                chunk ^= _rotate_bits(
                    tokens[offset - lag : offset - lag + len(chunk)], lag
                )
        # Recompute each text's leading keys, padding with its begin token instead of the previous text's tokens.
        text_starts = self.bounds[:-1]
        begin_tokens = tokens[num_positions:]
        leading = np.minimum(
            text_starts + np.arange(len(lags))[:, None], self.bounds[1:] - 1
        )
        keys[leading] = tokens[leading]
        for lag in lags:
            keys[leading] ^= _rotate_bits(
                np.where(
                    leading - lag < text_starts, begin_tokens, tokens[leading - lag]
                ),
                lag,
            )
            keys[num_positions:] ^= _rotate_bits(begin_tokens, lag)
        return (keys if start else keys[:num_positions]).view(np.int64)

    def following(self, values: np.ndarray) -> np.ndarray:
        """For each of the lower-order ``keys``, return the value at the position that uses it as context, or 0."""
        next_values = np.append(np.roll(values, -1), values.take(self.bounds[:-1]))
        next_values[self.bounds[1:] - 1] = 0
        return next_values

    @cached_property
    def contexts(self) -> np.ndarray:
        """The index of each position's context in the ``keys`` of the next lower order."""
        context_indices = np.arange(-1, self.bounds[-1] - 1)
        context_indices[self.bounds[:-1]] = self.bounds[-1] + np.arange(len(self.langs))
        return context_indices

    def first_places(self, start: int) -> np.ndarray:
        """For each of the ``keys``, return the position of its first occurrence in the same text."""
        return self.first_in_text(*ragged.group_hashes(self.keys(start)))

    def first_in_text(
        self, sort_order: np.ndarray, group_bounds: np.ndarray
    ) -> np.ndarray:
        """Compute ``first_places`` from ``group_hashes`` output, where a text's positions are adjacent in each group."""
        text_indices = np.arange(
            len(self.langs), dtype=np.min_scalar_type(len(self.langs))
        )
        key_text_indices = np.append(
            np.repeat(text_indices, np.diff(self.bounds)), text_indices
        ).take(sort_order)
        is_first = np.ones(len(sort_order), bool)
        is_first[1:] = key_text_indices[1:] != key_text_indices[:-1]
        is_first[group_bounds[:-1]] = True
        first_positions = np.arange(len(sort_order))
        duplicates = np.flatnonzero(~is_first)
        first_positions[sort_order.take(duplicates)] = sort_order.take(
            np.maximum.accumulate((duplicates - 1) * is_first.take(duplicates - 1))
        )
        return first_positions


@dataclass(frozen=True)
class OrderCounts:
    """Statistics for one n-gram order.

    ``kinds`` and ``discounts`` are per text: its language's distinct n-gram count and three discounts.
    ``n``, ``total`` and ``freed`` are the corpus counts per position.
    """

    kinds: np.ndarray
    discounts: np.ndarray
    n: np.ndarray
    total: np.ndarray
    freed: np.ndarray

    def of(self, text_slice: slice, position_slice: slice) -> OrderCounts:
        position_counts = (
            counts[position_slice] for counts in (self.n, self.total, self.freed)
        )
        return OrderCounts(
            self.kinds[text_slice], self.discounts[:, text_slice], *position_counts
        )


def compute_word_scores(
    trigrams: Trigrams,
    first_positions: list[np.ndarray],
    orders: Iterable[OrderCounts],
    leave_out: bool,
) -> Columns:
    """Compute the ``WORD_SCORES_SCHEMA`` columns from each order's ``first_places`` and counts, trigrams first.

    With ``leave_out``, each text's own counts are subtracted before it is scored.
    """
    orders, scores = list(orders), np.empty((len(SCORE_NAMES), len(trigrams.langs)))
    for text_slice in ragged.batch_slices(
        np.diff(trigrams.bounds), _POSITIONS_PER_CHUNK
    ):
        bounds = trigrams.bounds[text_slice.start : text_slice.stop + 1]
        position_slice = slice(bounds[0], bounds[-1])
        chunk_first_positions = [
            positions[position_slice] - bounds[0] for positions in first_positions
        ]
        counts = [order.of(text_slice, position_slice) for order in orders]
        scores[:, text_slice] = _scores(
            bounds - bounds[0], chunk_first_positions, counts, leave_out
        )
    return list(scores)


def _scores(
    bounds: np.ndarray,
    first_positions: list[np.ndarray],
    orders: list[OrderCounts],
    leave_out: bool,
) -> Columns:
    text_indices = ragged.owners(bounds)
    lengths = np.diff(bounds)
    contexts = [
        *(np.roll(lower_order, 1) for lower_order in first_positions[1:]),
        text_indices,
    ]
    for context_ids in contexts[:-1]:
        # An end token is never a context, so reuse its position as the ID of the text's initial context.
        context_ids[bounds[:-1]] = bounds[1:] - 1
    positions = np.arange(len(text_indices))
    discount_offsets = 4 * text_indices
    # Mask of the positions that add one to a count at the current order, which leave-one-out must subtract.
    is_held_out = np.full(len(text_indices), leave_out)
    terms = []
    for order, ngram_ids, context_ids in zip(orders, first_positions, contexts):
        discounts = np.vstack([np.zeros(len(lengths)), order.discounts]).T.ravel()
        is_first = ngram_ids == positions
        n_held_out = np.bincount(
            ngram_ids.compress(is_held_out), minlength=len(ngram_ids)
        ).take(ngram_ids)
        n = np.maximum(order.n.astype(np.int64, copy=False), n_held_out)
        n_remaining = n - n_held_out
        old_discount, new_discount = (
            discounts.take(discount_offsets + np.minimum(count, 3))
            for count in (n, n_remaining)
        )
        total = order.total - np.bincount(context_ids, is_held_out).take(context_ids)
        discount_mass = order.freed - np.bincount(
            context_ids, is_first * (old_discount - new_discount)
        ).take(context_ids)
        # An unseen context backs off entirely to the next lower order.
        is_seen, total = total > 0, np.maximum(total, 1)
        terms.append(
            (
                is_seen * (n_remaining - new_discount) / total,
                (is_seen * discount_mass + ~is_seen) / total,
            )
        )
        is_held_out = is_first & (n_remaining == 0) & leave_out
    # Unigrams back off to a uniform distribution over the language's vocabulary plus one unknown word.
    probabilities = [np.repeat(1 / (order.kinds + 1), lengths)]
    for discounted_probability, backoff_weight in reversed(terms):
        probabilities.append(
            discounted_probability + backoff_weight * probabilities[-1]
        )
    surprisal = -np.log(probabilities[-1])
    unigram_surprisal = -np.log(probabilities[1])
    in_text_surprisal = np.log(
        np.repeat(lengths, lengths) / np.bincount(ngram_ids).take(ngram_ids)
    )
    means = [
        np.bincount(text_indices, values) / lengths
        for values in (surprisal, unigram_surprisal, in_text_surprisal)
    ]
    return [
        *np.exp(means),
        np.sqrt(
            np.bincount(text_indices, (surprisal - np.repeat(means[0], lengths)) ** 2)
        )
        / lengths,
    ]
