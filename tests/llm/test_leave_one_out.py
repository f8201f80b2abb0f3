from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from pyspark.errors import SparkRuntimeException

from cabpulse.llm import compact, ragged
from cabpulse.llm.leave_one_out import score_leave_one_out
from cabpulse.llm.word_model import fit_word_model
from cabpulse.llm.word_scores import hashes, text_digest
from cabpulse.llm.words import EncodedWords
from tests.llm.support import EDGE_CASE_TEXTS, make_documents, random_text, words_of
from tests.llm.test_quality import (
    generate_markov_text,
    build_full_vocab_reference_model,
)


def test_packed_counts_round_trip_per_row():
    pairs = [*product([*range(-260, 260), -(2**50), 2**50], repeat=2)]
    packer = compact.CountPacker((range(-2, 3), range(51)))
    counts = np.array(pairs).T
    packed = pa.table(packer.pack(counts, np.array([0, 1, len(pairs)])))
    np.testing.assert_equal(packer.unpack(packed), counts)
    np.testing.assert_equal(packer.unpack(packed[1:]), counts[:, 1:])


@pytest.mark.parametrize(
    "count", [127, 4095, 4096, -4096, 2**15, 2**28 - 1, 2**28, 2**31]
)
def test_summing_eight_unpacked_counts_does_not_overflow(count):
    packer = compact.CountPacker((range(3),))
    counts = packer.unpack(
        pa.table(packer.pack(np.array([[1, count]]), np.array([0, 2])))
    )
    assert (8 * counts).tolist() == [[8, 8 * count]]


@pytest.mark.parametrize("sizes", [[], [0], [0, 2, 0, 0, 1, 0], [0, 500, 1]])
def test_owners_returns_parent_indices_for_short_and_long_lists(sizes):
    expected = [
        parent_index for parent_index, size in enumerate(sizes) for _ in range(size)
    ]
    assert (
        ragged.owners(5 + ragged.lengths_to_bounds(np.array(sizes, np.int64))).tolist()
        == expected
    )


@pytest.mark.parametrize("count", [1, -5, 2**27, 2**31])
def test_summing_eight_dense_or_sparse_group_sums_does_not_overflow(count):
    sums = ragged.group_sums(
        np.array([[count] * 6, [0] * 5 + [count]]), np.array([2, 0, 2, 0, 0, 2]), 3
    )
    assert (8 * sums).tolist() == [[24 * count, 0, 24 * count], [0, 0, 8 * count]]


def test_assigns_one_code_per_word_and_group():
    texts = ["a b a", "", "b c", "c a b", "b b"]
    groups = [0, 1, 300, 0, 2]
    words = EncodedWords.of(pa.array(texts))
    codes, word_indices, group_ids = words.apart(np.array(groups))
    pairs = list(zip(words.distinct.take(word_indices).to_pylist(), group_ids))
    expected = [
        (word, group) for text, group in zip(texts, groups) for word in text.split()
    ]
    assert [pairs[code] for code in codes] == expected and len(pairs) == len(
        set(expected)
    )


def test_packed_keys_round_trip_per_row():
    keys = np.array([-(2**63), -1, 2**63 - 1, -5, 0, 1, 2**48, 2**49 + 7])
    packed = pa.table(compact.pack_keys(keys, np.array([0, 3, 4, 8])))
    np.testing.assert_equal(compact.unpack_keys(packed), (keys, [0, 3, 4, 8]))
    np.testing.assert_equal(compact.unpack_keys(packed[1:]), (keys[3:], [0, 1, 5]))


@pytest.mark.parametrize("dtype", [np.int64, np.uint64])
def test_group_hashes_separates_hashes_differing_only_in_low_bits(dtype):
    values = (
        np.random.default_rng(0)
        .choice([-(2**63), -2, -1, 0, 1, 2, 2**40, 2**63 - 1], 500)
        .view(dtype)
    )
    sort_order, run_bounds = ragged.group_hashes(values)
    np.testing.assert_equal(sort_order, np.argsort(values, kind="stable"))
    np.testing.assert_equal(
        np.diff(run_bounds), np.unique(values, return_counts=True)[1]
    )


@pytest.mark.parametrize(
    "texts", [[""], EDGE_CASE_TEXTS[1:], [" ".join(f"w{n}" for n in range(70_000))] * 2]
)
def test_packed_words_round_trip(texts):
    words = compact.unpack_words(compact.pack_words(EncodedWords.of(pa.array(texts))))
    decoded = words.distinct.take(words.codes).to_pylist()
    assert [
        decoded[start:stop] for start, stop in zip(words.bounds, words.bounds[1:])
    ] == list(map(words_of, texts))


def test_word_hash_depends_on_every_byte_and_not_on_adjacent_words():
    words = ["\0" * length for length in range(50)]
    words += [
        f"{word[:i]}{replacement}{word[i + 1 :]}"
        for word in words
        for i in range(len(word))
        for replacement in "\1a"
    ]
    batch_hashes = hashes(pa.array(words)).tolist()
    assert len(set(batch_hashes)) == len(words)
    assert batch_hashes == [hashes(pa.array([word]))[0] for word in words]


def test_scores_match_reference_across_multiple_parts_and_buckets(spark):
    rows = [(n, random_text(n), "aa") for n in range(20)] + [
        (n, generate_markov_text(n), "bb") for n in range(20, 40)
    ]
    rows += [
        rows[0],
        (None, random_text(1), "aa"),
        (41, "", "aa"),
        (42, "so " * 400, "aa"),
        (43, random_text(2), "cc"),
    ]
    rows += [(44, "so so so", "aa"), (45, random_text(45, 4000), "aa")]
    expected = {}
    for i, (doc_id, text, lang) in enumerate(rows):
        other_texts = [row[1] for row in rows[:i] + rows[i + 1 :] if row[2] == lang]
        full_model = build_full_vocab_reference_model([*other_texts, text])
        loo_model = build_full_vocab_reference_model(other_texts)
        loo_model.discounts, loo_model.symbols = (
            full_model.discounts,
            full_model.symbols,
        )
        expected[doc_id] = loo_model.perplexity(text)
    docs = make_documents(spark, rows)
    scores_df = score_leave_one_out(docs, part_bytes=16_000, bucket_bytes=1000)
    actual = (
        docs.select("*", text_digest())
        .join(scores_df, ["digest", "lang"])
        .select("doc_id", "perplexity")
        .collect()
    )
    assert len(actual) == len(rows) and dict(actual) == pytest.approx(expected)


@pytest.mark.parametrize("common_grams", [0, 30])
def test_scores_match_reference_with_few_or_no_broadcast_ngrams(spark, common_grams):
    texts = [generate_markov_text(n, 200) for n in range(16)]
    expected = []
    full_model = build_full_vocab_reference_model(texts)
    for i, text in enumerate(texts):
        loo_model = build_full_vocab_reference_model(texts[:i] + texts[i + 1 :])
        loo_model.discounts, loo_model.symbols = (
            full_model.discounts,
            full_model.symbols,
        )
        expected.append(loo_model.perplexity(text))
    docs = make_documents(spark, [(n, text, "aa") for n, text in enumerate(texts)])
    actual = score_leave_one_out(
        docs, bucket_bytes=5000, common_grams=common_grams
    ).collect()
    assert sorted(row.perplexity for row in actual) == pytest.approx(sorted(expected))


def test_scores_match_reference_when_word_has_40_000_distinct_neighbours(spark):
    texts = [" ".join(f"the w{n}x{k}" for k in range(5000)) for n in range(8)]
    short_text = "the w0x1 the end"
    full_model = build_full_vocab_reference_model([*texts, short_text])
    loo_model = build_full_vocab_reference_model(texts)
    loo_model.discounts, loo_model.symbols = full_model.discounts, full_model.symbols
    docs = make_documents(
        spark, [(n, text, "aa") for n, text in enumerate([short_text, *texts])]
    )
    scored_df = docs.select("*", text_digest()).join(
        score_leave_one_out(docs), ["digest", "lang"]
    )
    assert scored_df.filter("doc_id = 0").first().perplexity == pytest.approx(
        loo_model.perplexity(short_text)
    )


@pytest.mark.parametrize("broadcast_entries", [0, 300, 10**6])
def test_standard_word_model_matches_reference_for_any_broadcast_limit(
    spark, broadcast_entries
):
    train_rows = [(n, random_text(n), "aa") for n in range(20)] + [
        (n, generate_markov_text(n), None) for n in range(20, 40)
    ]
    eval_rows = [
        train_rows[0],
        train_rows[0],
        (100, random_text(100), "aa"),
        (101, random_text(100), None),
        (102, "", "aa"),
    ]
    reference_models = {
        lang: build_full_vocab_reference_model(
            [row[1] for row in train_rows if row[2] == lang]
        )
        for lang in ("aa", None)
    }
    model = fit_word_model(
        make_documents(spark, train_rows), broadcast_entries=broadcast_entries
    )
    actual = (
        model.perplexities(make_documents(spark, eval_rows))
        .select("doc_id", "perplexity")
        .collect()
    )
    assert len(actual) == len(eval_rows)
    assert dict(actual) == pytest.approx(
        {
            doc_id: reference_models[lang].perplexity(text)
            for doc_id, text, lang in eval_rows
        }
    )


def test_leave_one_out_model_raises_on_unseen_text(spark):
    model = fit_word_model(
        make_documents(spark, [(1, random_text(1))]), for_itself=True
    )
    with pytest.raises(
        SparkRuntimeException, match="only the texts that it was counted from"
    ):
        model.perplexities(make_documents(spark, [(2, random_text(2))])).collect()
