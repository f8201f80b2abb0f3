"""Apply a ``tokenizers`` file word by word, caching results so that a worker encodes each distinct word once."""

from __future__ import annotations

import os
import re
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from cabpulse.llm import ragged
from cabpulse.llm.plain_words import PlainWordEncoder
from cabpulse.llm.tasks import load_cached
from cabpulse.llm.words import WordCache, EncodedWords

_TOKEN_IDS_TYPE = pa.list_(pa.int32())
_WORDS_PER_CALL = 4096
_PROBE_TEXT = "It's 12 o'clock,  Zoë said.\n\n\tThey'll wait \u00a0 here… \r\n"


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the tokenizer's path in ``folder`` (default ``$TOKENIZER_DIR``). It must also exist on the executors."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def find_word_breaks(utf8: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Return the sorted byte offsets that no token spans: text boundaries and the start of whitespace after a word."""
    is_whitespace = (utf8 == 0x20) | ((utf8 >= 0x09) & (utf8 <= 0x0D))
    is_break = np.zeros(len(utf8) + 4, bool)
    is_break[1 : len(utf8)] = is_whitespace[1:] & (utf8[:-1] > 0x20)
    # Characters with these UTF-8 lead bytes may be whitespace themselves, so do not break after them.
    is_break[np.flatnonzero(utf8 == 0xC2) + 2] = False
    is_break[np.flatnonzero((utf8 >= 0xE1) & (utf8 <= 0xE3)) + 3] = False
    is_break[bounds] = True
    return np.flatnonzero(is_break)


def _split_at_word_breaks(texts: pa.Array) -> EncodedWords:
    """Split texts at word breaks, keeping each word's leading whitespace."""
    utf8, bounds = ragged.from_strings(texts)
    breaks = find_word_breaks(utf8, bounds)
    return EncodedWords.coded(
        ragged.to_strings(utf8, breaks), np.searchsorted(breaks, bounds)
    )


class WordwiseTokenizer:
    """Matches the output of ``tokenizers`` with ``add_special_tokens=False`` and no truncation or padding."""

    def __init__(self, path: str):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._library = Tokenizer.from_file(path)
        self._library.no_truncation()
        self._library.no_padding()
        self.id_type = np.dtype(
            "<u2" if self._library.get_vocab_size() <= 1 << 16 else "<u4"
        )
        added_tokens = self._library.get_added_tokens_decoder().values()
        self._added = {token.content for token in added_tokens}
        self._plain = (
            PlainWordEncoder(self._library)
            if PlainWordEncoder.suits(self._library)
            else None
        )
        self._ids = WordCache(_TOKEN_IDS_TYPE)
        self._pre_tokens = WordCache(pa.list_(pa.string()))
        is_context_dependent = any(
            token.lstrip
            or token.rstrip
            or token.single_word
            or token.normalized
            or re.search(r"\s", token.content)
            for token in added_tokens
        )
        probe = pa.array([_PROBE_TEXT])
        if is_context_dependent or not self.encode(probe).equals(
            self._encode_each(probe)
        ):
            raise ValueError(f"{path} does not tokenize each word on its own")

    def encode(self, texts: pa.Array) -> pa.ListArray:
        words = _split_at_word_breaks(texts)
        ids, bounds = ragged.from_lists(
            self._ids.apply(self._encode_new, words.distinct).take(words.codes)
        )
        return ragged.to_lists(ids, bounds[words.bounds])

    def decode(self, ids: pa.ListArray) -> pa.StringArray:
        """Decode ids, keeping special tokens and skipping unknown ids. Join with spaces if the file has no decoder."""
        values, bounds = ragged.from_lists(ids)
        if not (in_vocab := (values >= 0) & (values < len(self._tokens))).all():
            values, bounds = (
                values[in_vocab],
                ragged.lengths_to_bounds(in_vocab)[bounds],
            )
        if self._library.decoder is not None:
            rows = (values[start:stop].tolist() for start, stop in pairwise(bounds))
            return pa.array(
                [self._library.decode(row, skip_special_tokens=False) for row in rows],
                pa.string(),
            )
        return pc.binary_join(ragged.to_lists(self._tokens.take(values), bounds), " ")

    def pre_tokens(self, texts: pa.Array) -> EncodedWords:
        """Split texts into pre-tokens, which the model never merges across. Each added token is its own pre-token."""
        words = _split_at_word_breaks(texts)
        word_pre_tokens = self._pre_tokens.apply(
            self._pre_tokenize_each, words.distinct
        )
        encoded = EncodedWords.coded(
            word_pre_tokens.flatten(), word_pre_tokens.offsets.to_numpy()
        )
        codes, bounds = ragged.from_lists(
            ragged.to_lists(encoded.codes, encoded.bounds).take(words.codes)
        )
        return EncodedWords(encoded.distinct, codes, bounds[words.bounds])

    def count_pieces(self, pre_tokens: pa.Array) -> np.ndarray:
        tokenize = self._library.model.tokenize
        return np.array(
            [
                1 if pre_token in self._added else len(tokenize(pre_token))
                for pre_token in pre_tokens.to_pylist()
            ],
            np.int32,
        )

    @cached_property
    def _tokens(self) -> pa.StringArray:
        return pa.array(
            map(self._library.id_to_token, range(self._library.get_vocab_size())),
            pa.string(),
        )

    def _encode_new(self, words: pa.StringArray) -> pa.ListArray:
        if self._plain is None:
            return self._encode_each(words)
        is_plain = self._plain.takes(words)
        ids = pa.concat_arrays(
            [
                self._plain.encode(words.filter(is_plain)),
                self._encode_each(words.filter(~is_plain)),
            ]
        )
        return ids.take(
            np.where(is_plain, is_plain.cumsum(), is_plain.sum() + (~is_plain).cumsum())
            - 1
        )

    def _encode_each(self, words: pa.StringArray) -> pa.ListArray:
        id_batches = [pa.array([], _TOKEN_IDS_TYPE)]
        for start in range(0, len(words), _WORDS_PER_CALL):
            word_batch = (
                words.slice(start, _WORDS_PER_CALL)
                .to_numpy(zero_copy_only=False)
                .tolist()
            )
            encodings = self._library.encode_batch_fast(
                word_batch, add_special_tokens=False
            )
            id_batches.append(
                pa.array([encoding.ids for encoding in encodings], _TOKEN_IDS_TYPE)
            )
        return pa.concat_arrays(id_batches)

    def _pre_tokenize_each(self, words: pa.StringArray) -> pa.ListArray:
        longest_first = sorted(self._added, key=len, reverse=True)
        split_on_added_tokens = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        ).split
        normalize = (
            self._library.normalizer.normalize_str
            if self._library.normalizer is not None
            else str
        )
        split = self._library.pre_tokenizer.pre_tokenize_str

        def split_word(word: str) -> list[str]:
            pre_tokens = []
            for part in split_on_added_tokens(word):
                pre_tokens += (
                    [part]
                    if part in self._added
                    else [pre_token for pre_token, _ in split(normalize(part))]
                )
            return pre_tokens

        return pa.array(
            map(split_word, words.to_numpy(zero_copy_only=False)),
            pa.list_(pa.string()),
            size=len(words),
        )


def load_tokenizer(path: str) -> WordwiseTokenizer:
    """Load the tokenizer once per worker process, so that its tasks share the word caches."""
    return load_cached(WordwiseTokenizer, path)
