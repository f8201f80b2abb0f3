"""Tokenisation and dictionary encoding for a batch of texts, so that each distinct word is processed once."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from cabpulse.llm import ragged

CACHE_MAX_BYTES = 32 << 20
# An odd multiplier that mixes every input bit into the high bits.
HASH_MULTIPLIER = 0x1E3779B97F4A7C15


def split_words(texts: pa.Array) -> tuple[pa.StringArray, np.ndarray]:
    """Split texts on ASCII whitespace and return the flattened words and the bounds of each text."""
    tokens = pc.ascii_split_whitespace(texts.cast(pa.string()))
    is_word = pc.binary_length(tokens.values).to_numpy() > 0
    return (
        tokens.values.filter(is_word),
        ragged.lengths_to_bounds(is_word)[tokens.offsets.to_numpy()],
    )


def suffix_hashes(words: pa.StringArray) -> np.ndarray:
    """Hash each word's length and last eight bytes, as a cheap prefilter for equality checks."""
    utf8, bounds = ragged.from_strings(words)
    lengths = np.diff(bounds)
    hash_values = np.ndarray(
        len(utf8) + 1, "<i8", np.append(np.zeros(8, np.uint8), utf8), strides=(1,)
    )[bounds[1:]]
    hash_values >>= 64 - 8 * np.minimum(lengths, 8)
    hash_values *= HASH_MULTIPLIER
    hash_values ^= (hash_values >> 32) + lengths
    return hash_values


def lookup_positions(words: pa.Array, vocabulary: pa.Array) -> np.ndarray:
    """Return the index of each word in ``vocabulary``, or -1 if it is missing.

    Neither array may contain duplicates. The hash table is built only on ``words``, which is expected to be smaller.
    """
    word_indices = pc.index_in(vocabulary, words).fill_null(-1).to_numpy()
    matched_positions = np.flatnonzero(word_indices >= 0)
    positions = np.full(len(words), -1)
    positions[word_indices[matched_positions]] = matched_positions
    return positions


@dataclass(frozen=True)
class EncodedWords:
    """Dictionary-encoded words, where ``distinct[codes[bounds[i]:bounds[i + 1]]]`` are the words of text ``i``."""

    distinct: pa.StringArray
    codes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def coded(cls, words: pa.StringArray, bounds: np.ndarray) -> EncodedWords:
        encoded = words.dictionary_encode()
        return cls(
            encoded.dictionary, encoded.indices.to_numpy().astype(np.int64), bounds
        )

    @classmethod
    def of(cls, texts: pa.Array) -> EncodedWords:
        return cls.coded(*split_words(texts))

    @classmethod
    def uncoded(cls, texts: pa.Array) -> EncodedWords:
        """Give every occurrence its own code, for operations that are cheaper than deduplicating the words."""
        words, bounds = split_words(texts)
        return cls(words, np.arange(len(words)), bounds)

    @cached_property
    def owners(self) -> np.ndarray:
        return ragged.owners(self.bounds)

    def total(self, counts: pa.Array) -> np.ndarray:
        """Sum ``counts``, which has one value per distinct word, over the words of each text."""
        return ragged.segment_sums(counts.to_numpy()[self.codes], self.bounds)

    def apart(
        self, text_groups: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Re-encode by (word, group) and return the new codes, along with the word and group of each code.

        A word keeps its original code in one of its groups and gets a new code in each of the others.
        """
        num_groups = int(text_groups.max(initial=0)) + 1
        token_groups = np.repeat(
            text_groups.astype(np.min_scalar_type(num_groups)), np.diff(self.bounds)
        )
        primary_groups = np.zeros(len(self.distinct), token_groups.dtype)
        primary_groups[self.codes] = token_groups
        recode_positions = np.flatnonzero(
            primary_groups.take(self.codes) != token_groups
        )
        pairs = pa.array(
            self.codes.take(recode_positions) * num_groups
            + token_groups.take(recode_positions)
        ).dictionary_encode()
        codes, (pair_words, pair_groups) = self.codes.copy(), np.divmod(
            pairs.dictionary.to_numpy(), num_groups
        )
        codes[recode_positions] = len(primary_groups) + pairs.indices.to_numpy()
        return (
            codes,
            np.append(np.arange(len(primary_groups)), pair_words),
            np.append(primary_groups, pair_groups),
        )

    def frequencies(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the text index, word code and count of each distinct (text, word) pair, ordered by text."""
        pairs, counts = np.unique(self.owners << 32 | self.codes, return_counts=True)
        return pairs >> 32, pairs & 0xFFFFFFFF, counts


class WordCache:
    """Caches the results of one function over distinct words. When full, it evicts the least frequently used half.

    The cache does not store the function, so a model that owns both has no reference cycle and is freed as soon as a
    worker releases it.
    """

    def __init__(self, result_type: pa.DataType, max_bytes: int = CACHE_MAX_BYTES):
        self._max_bytes = max_bytes
        self._words = pa.array([], pa.string())
        self._results = pa.array([], result_type)
        self._uses = np.zeros(0, np.int32)

    def apply(
        self, function: Callable[[pa.StringArray], pa.Array], words: pa.StringArray
    ) -> pa.Array:
        cache_indices = lookup_positions(words, self._words)
        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses] = len(self._words) + np.arange(len(misses))
        new_words = words.take(misses)
        self._results = pa.concat_arrays([self._results, function(new_words)])
        self._words = pa.concat_arrays([self._words, new_words])
        self._uses = np.concatenate([self._uses, np.zeros(len(new_words), np.int32)])
        self._uses[cache_indices] += 1
        results = self._results.take(cache_indices)
        while (
            len(self._words)
            and self._words.nbytes + self._results.nbytes > self._max_bytes
        ):
            most_used = np.argsort(-self._uses, kind="stable")[: len(self._uses) // 2]
            self._words, self._results, self._uses = (
                self._words.take(most_used),
                self._results.take(most_used),
                self._uses[most_used],
            )
        return results
