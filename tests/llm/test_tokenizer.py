import json
from itertools import product
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cabpulse.llm.tokenizer import WordwiseTokenizer, load_tokenizer
from cabpulse.llm.words import WordCache
from tests.llm.support import library, library_ids

FRAGMENTS = [*"aZé1'.!<|> \t\n\r\x0b\x1c\x85\xa0\u2003\u3000\u0301Σİ日🙂"]
FRAGMENTS += ["'s", "'ll", "the", "  ", "<|endoftext|>"]
TEXTS = st.lists(
    st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join)
    | st.text(max_size=30),
    max_size=5,
)


@settings(max_examples=300, deadline=None)
@given(texts=TEXTS)
def test_wordwise_tokenization_matches_library_on_full_texts(any_tokenizer, texts):
    tokenizer = load_tokenizer(any_tokenizer)
    array = pa.array(["skipped", *texts])[1:]
    expected = [list(library_ids(any_tokenizer, text)) for text in texts]
    ids = tokenizer.encode(array)
    assert ids.to_pylist() == expected
    assert tokenizer.decode(ids).to_pylist() == [
        library(any_tokenizer).decode(row, False) for row in expected
    ]
    pre_tokens = tokenizer.pre_tokens(array)
    assert pre_tokens.total(
        pa.array(tokenizer.count_pieces(pre_tokens.distinct))
    ).tolist() == list(map(len, expected))


def test_plain_ascii_words_skip_library_fallback(word_tokenizer, monkeypatch):
    tokenizer = WordwiseTokenizer(word_tokenizer)
    fallback_words = []
    original_encode = tokenizer._encode_each
    monkeypatch.setattr(
        tokenizer,
        "_encode_each",
        lambda words: fallback_words.extend(words.to_pylist())
        or original_encode(words),
    )
    text = "Plain, WORDS\n\tof 2024?! isn't a</w> café a<|endoftext|> x\x1cy end. "
    assert tokenizer.encode(pa.array([text])).to_pylist() == [
        list(library_ids(word_tokenizer, text))
    ]
    assert fallback_words == [" isn't", " café", " a<|endoftext|>", " x\x1cy"]


def test_token_ids_match_library_for_all_ascii_pairs(any_tokenizer):
    texts = [
        template.format(*pair)
        for pair in product(map(chr, range(128)), repeat=2)
        for template in ("{}{}", "th{}{}e")
    ]
    actual = load_tokenizer(any_tokenizer).encode(pa.array(texts))
    assert actual.to_pylist() == [
        list(library_ids(any_tokenizer, text)) for text in texts
    ]


def test_cased_tokenizer_preserves_case(word_tokenizer, tmp_path):
    config = json.loads(Path(word_tokenizer).read_text())
    path = str(tmp_path / "cased.json")
    config["normalizer"]["normalizers"].remove({"type": "Lowercase"})
    Path(path).write_text(json.dumps(config))
    [actual] = WordwiseTokenizer(path).encode(pa.array(["Upper CASE"])).to_pylist()
    assert (
        tuple(actual)
        == library_ids(path, "Upper CASE")
        != library_ids(word_tokenizer, "Upper CASE")
    )


def test_rejects_tokenizer_that_crosses_word_boundaries(word_tokenizer, tmp_path):
    config = json.loads(Path(word_tokenizer).read_text())
    config["normalizer"] = {
        "type": "Replace",
        "pattern": {"String": " "},
        "content": "",
    }
    (tmp_path / "joined.json").write_text(json.dumps(config))
    with pytest.raises(ValueError, match="each word on its own"):
        WordwiseTokenizer(str(tmp_path / "joined.json"))


def test_full_cache_evicts_rare_words_and_returns_correct_results():
    cache_misses = []

    def to_upper(words):
        cache_misses.extend(words.to_pylist())
        return pc.utf8_upper(words)

    cache = WordCache(pa.string(), max_bytes=400)
    for step in range(50):
        words = [f"rare{step}", "common", f"scarce{step}"]
        assert cache.apply(to_upper, pa.array(words)).to_pylist() == [
            word.upper() for word in words
        ]
    cache.apply(to_upper, pa.array(["rare30"]))
    assert cache_misses.count("common") == 1 and cache_misses.count("rare30") == 2
