"""Fast path for encoding plain ASCII words with tokenizers that use CLIP-style preprocessing.

These tokenizers lowercase each word and split it into letter runs, single digits and punctuation runs. For short words
this costs more than the BPE merges, so it is vectorized here and the ``tokenizers`` library only applies the merges.
"""

from __future__ import annotations

import json
import re
import string
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.models import BPE
from tokenizers.pre_tokenizers import WhitespaceSplit

from cabpulse.llm import ragged
from cabpulse.llm.words import EncodedWords

_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
]
_NORMALIZERS += [{"type": "Lowercase"}]
_PRE_TOKEN_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_PRE_TOKENIZERS = [
    {
        "type": "Split",
        "pattern": {"Regex": _PRE_TOKEN_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]
_END_OF_WORD_SUFFIX = "</w>"
_PRE_TOKENS_PER_CALL = 256

_BLANK, _LETTER, _DIGIT, _SIGN = range(4)
_BYTE_TO_CHAR_CLASS = np.full(256, _SIGN, np.uint8)
_BYTE_TO_CHAR_CLASS[list(string.whitespace.encode())] = _BLANK
_BYTE_TO_CHAR_CLASS[list(string.ascii_lowercase.encode())] = _LETTER
_BYTE_TO_CHAR_CLASS[list(string.digits.encode())] = _DIGIT


class PlainWordEncoder:
    """Produces the same ids as the original tokenizer, provided it passes ``suits`` and the words pass ``takes``."""

    def __init__(self, tokenizer: Tokenizer):
        self._merges = Tokenizer(tokenizer.model)
        self._merges.pre_tokenizer = WhitespaceSplit()
        vocabulary = self._merges.get_vocab()
        self._ends_unit = np.zeros(max(vocabulary.values()) + 1, bool)
        self._ends_unit[
            [
                token_id
                for token, token_id in vocabulary.items()
                if token.endswith(_END_OF_WORD_SUFFIX)
            ]
        ] = True
        added_patterns = (
            re.escape(token.content)
            for token in tokenizer.get_added_tokens_decoder().values()
        )
        self._not_plain = "|".join([r"[^\t-\r -~]", "'", *added_patterns])

    @staticmethod
    def suits(tokenizer: Tokenizer) -> bool:
        """Return whether the tokenizer supports the fast path.

        It must use the expected preprocessing steps and have tokens for every printable ASCII character, with and
        without the end-of-word suffix, so that a pre-token's last id always marks its end.
        """
        pipeline = Tokenizer(BPE())
        model = tokenizer.model
        if (
            tokenizer.normalizer is None
            or tokenizer.pre_tokenizer is None
            or not isinstance(model, BPE)
        ):
            return False
        pipeline.normalizer, pipeline.pre_tokenizer = (
            tokenizer.normalizer,
            tokenizer.pre_tokenizer,
        )
        config = json.loads(pipeline.to_str())
        printable_chars = map(chr, range(0x21, 0x7F))
        return (
            config["normalizer"].get("normalizers") == _NORMALIZERS
            and config["pre_tokenizer"].get("pretokenizers") == _PRE_TOKENIZERS
            and model.end_of_word_suffix == _END_OF_WORD_SUFFIX
            and not (model.continuing_subword_prefix or model.ignore_merges)
            and all(
                model.token_to_id(char + suffix) is not None
                for char in printable_chars
                for suffix in ("", _END_OF_WORD_SUFFIX)
            )
        )

    def takes(self, words: pa.StringArray) -> np.ndarray:
        """Return a mask of words with only printable ASCII or ASCII whitespace, and no apostrophe or added token."""
        return ~pc.match_substring_regex(words, self._not_plain).to_numpy(
            zero_copy_only=False
        )

    def encode(self, words: pa.StringArray) -> pa.ListArray:
        pre_tokens = _pre_tokenize(words)
        batch_bounds = np.append(
            np.arange(0, len(pre_tokens.distinct), _PRE_TOKENS_PER_CALL),
            len(pre_tokens.distinct),
        )
        lines = pc.binary_join(
            ragged.to_lists(pre_tokens.distinct, batch_bounds), " "
        ).to_pylist()
        encoded_lines = (
            self._merges.encode_batch_fast([line], add_special_tokens=False)[0].ids
            for line in lines
        )
        ids = np.fromiter(chain.from_iterable(encoded_lines), np.int32)
        ids_by_pre_token = ragged.to_lists(
            ids, np.append(0, np.flatnonzero(self._ends_unit.take(ids)) + 1)
        )
        ids, bounds = ragged.from_lists(ids_by_pre_token.take(pre_tokens.codes))
        return ragged.to_lists(ids, bounds[pre_tokens.bounds])


def _pre_tokenize(words: pa.StringArray) -> EncodedWords:
    utf8, bounds = ragged.from_strings(pc.ascii_lower(words))
    char_classes = _BYTE_TO_CHAR_CLASS.take(utf8)
    is_boundary = np.zeros(len(utf8) + 1, bool)
    is_boundary[1:-1] = (char_classes[1:] != char_classes[:-1]) | (
        char_classes[1:] == _DIGIT
    )
    is_boundary[bounds] = True
    split_points = np.flatnonzero(is_boundary)
    is_pre_token = char_classes.take(split_points[:-1]) != _BLANK
    pre_tokens = ragged.to_strings(utf8, split_points).filter(is_pre_token)
    return EncodedWords.coded(
        pre_tokens,
        ragged.lengths_to_bounds(is_pre_token)[np.searchsorted(split_points, bounds)],
    )
