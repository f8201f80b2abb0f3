import math
import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from cabpulse.llm import jobs, kneser_ney, quality
from cabpulse.llm.kneser_ney import SortedHashArray, fit_kneser_ney
from cabpulse.llm.ngrams import NUM_SYMBOLS, count_vocabulary
from cabpulse.llm.word_model import fit_word_model
from cabpulse.llm.words import EncodedWords
from tests.llm.support import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_ROWS,
    EDGE_CASE_TEXTS,
    WORDS,
    row_multiset,
    make_documents,
    measure_peak_disk_bytes,
    random_text,
    words_of,
)
from tests.support import count_shuffled_rows


def plain_counts(text: str | None) -> tuple:
    words = words_of(text)
    lines = [line for line in (text or "").split("\n") if words_of(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        i + offset
        for i, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    symbol_count = sum(char in "#*$%&|<>" for char in text or "")
    return (
        len(words),
        sum(map(len, words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def expected_base_quality_row(doc_id: int | None, text: str | None) -> tuple:
    counts = plain_counts(text)
    return doc_id, *counts, counts[0] < 50 or 2 * counts[4] > counts[0]


class ReferenceKneserNeyModel:
    """Dictionary-based reference implementation of modified Kneser-Ney for lowercase text in a single language."""

    def __init__(
        self, texts: list[str], min_count: int = 5, symbols: int = NUM_SYMBOLS
    ):
        self.symbols = symbols
        word_counts = Counter(word for text in texts for word in text.split())
        self.known = {word for word, count in word_counts.items() if count >= min_count}
        self.counts = {
            3: Counter(ngram for text in texts for ngram in self.trigrams(text))
        }
        self.counts[2] = Counter(ngram[1:] for ngram in self.counts[3])
        self.counts[1] = Counter(ngram[1:] for ngram in self.counts[2])
        self.discounts = {}
        self.following = defaultdict(list)
        for order, counts in self.counts.items():
            n = Counter(counts.values())
            estimates = [
                k - (k + 1) * n[1] / (n[1] + 2 * n[2]) * n[k + 1] / n[k]
                for k in (1, 2, 3)
                if n[1] and n[k]
            ]
            self.discounts[order] = [
                0,
                *(
                    estimates
                    if len(estimates) == 3 and min(estimates) > 0
                    else (0.5, 1, 1.5)
                ),
            ]
            for ngram, count in counts.items():
                self.following[ngram[:-1]].append(count)

    def trigrams(self, text: str) -> list[tuple]:
        words = [
            "<s>",
            "<s>",
            *(word if word in self.known else "<unk>" for word in text.split()),
            "</s>",
        ]
        return list(zip(words, words[1:], words[2:]))

    def probability(self, ngram: tuple) -> float:
        lower_order_prob = (
            self.probability(ngram[1:]) if ngram[1:] else 1 / self.symbols
        )
        successor_counts = self.following[ngram[:-1]]
        count = self.counts[len(ngram)][ngram]
        discounts = self.discounts[len(ngram)]
        backoff_mass = sum(
            discounts[min(successor_count, 3)] for successor_count in successor_counts
        )
        return (
            (count - discounts[min(count, 3)] + backoff_mass * lower_order_prob)
            / sum(successor_counts)
            if successor_counts
            else lower_order_prob
        )

    def perplexity(self, text: str) -> float:
        return math.exp(
            -np.mean(
                [math.log(self.probability(ngram)) for ngram in self.trigrams(text)]
            )
        )


def generate_markov_text(seed: int, num_words: int = 60) -> str:
    """Generate text from a Markov chain over 40 words, each with eight possible successors."""
    rng = random.Random(seed)
    states = [rng.randrange(40)]
    while len(states) < num_words:
        states.append((7 * states[-1] + rng.randrange(8)) % 40)
    return " ".join(WORDS[state] for state in states)


@given(
    st.lists(
        st.lists(st.sampled_from([*"ab#é<\n\r\t\xa0 ", " a ", " b "]), max_size=40).map(
            "".join
        ),
        min_size=1,
    )
)
def test_text_counts_match_python_reference(texts):
    actual = quality.compute_text_counts(
        pa.array(texts), EncodedWords.of(pa.array(texts))
    )
    assert list(zip(*actual)) == list(map(plain_counts, texts))


def test_words_sharing_a_long_suffix_are_not_counted_as_repeats():
    texts = [
        " ".join(f"{prefix}-the-same-ending" for prefix in letters)
        for letters in ("abcdefg", "abcdabc")
    ]
    actual = quality.compute_text_counts(
        pa.array(texts), EncodedWords.uncoded(pa.array(texts))
    )
    assert list(zip(*actual)) == list(map(plain_counts, texts))


def test_vocabulary_is_exact_for_words_skewed_across_partitions(spark):
    texts = ["spread " * 17 + "short " * 16, *["spread short " + "common " * 187] * 3]
    docs = spark.createDataFrame(
        [(text, "aa") for text in texts], "text string, lang string"
    )
    assert docs.groupBy(F.spark_partition_id()).count().count() == 4
    assert count_vocabulary(docs, min_share=19.5 / 600).words.to_pylist() == [
        "",
        "common",
        "spread",
    ]


def test_sorted_hash_array():
    array = SortedHashArray.of(
        np.array([5, -7, 2**62, 5]), np.array([0.5, 0.7, 0.2, 0.5])
    )
    assert (np.diff(array.hashes.astype(object)) > 0).all()
    np.testing.assert_equal(
        array.get(np.array([-7, 6, 5, 2**62, 0])), [0.7, np.nan, 0.5, 0.2, np.nan]
    )


@pytest.mark.parametrize("broadcast_entries", [0, 1500, 10**6])
def test_perplexities_match_reference_for_any_broadcast_limit(spark, broadcast_entries):
    rows = [(n, random_text(n), "aa") for n in range(60)] + [
        (n, generate_markov_text(n), None) for n in range(60, 90)
    ]
    unseen_rows = [
        (100, random_text(100), "aa"),
        (101, random_text(101), None),
        (102, "", "aa"),
    ]
    reference_models = {
        lang: ReferenceKneserNeyModel([row[1] for row in rows if row[2] == lang])
        for lang in ("aa", None)
    }
    model = fit_kneser_ney(
        make_documents(spark, rows), broadcast_entries=broadcast_entries
    )
    actual = dict(
        model.perplexities(make_documents(spark, rows + unseen_rows))
        .select("doc_id", "perplexity")
        .collect()
    )
    assert actual == pytest.approx(
        {
            doc_id: reference_models[lang].perplexity(text)
            for doc_id, text, lang in rows + unseen_rows
        }
    )


@pytest.mark.parametrize("for_itself", [False, True])
def test_edge_case_scores_are_independent_of_rare_entry_batching(
    spark, monkeypatch, for_itself
):
    rows = [
        *(row for row in EDGE_CASE_ROWS if row[1] != EDGE_CASE_TEXTS[-1]),
        (200, "few words", "bb"),
    ]
    rows += [(n, generate_markov_text(n % 10), "aa") for n in range(300, 330)]
    train_docs = make_documents(spark, rows)
    eval_docs = make_documents(
        spark, [*rows, (400, random_text(400), "aa"), (401, random_text(1), "unseen")]
    )
    expected = row_multiset(
        fit_kneser_ney(train_docs, for_itself).perplexities(eval_docs)
    )
    monkeypatch.setattr(kneser_ney, "_LOOKED_UP_AT_ONCE", 200)
    model = fit_kneser_ney(train_docs, for_itself, broadcast_entries=0)
    assert (
        row_multiset(model.perplexities(eval_docs)) == expected
        and expected.total() == len(rows) + 2
    )
    # Scoring a single null text leaves most buckets with no lookup requests.
    assert row_multiset(
        model.perplexities(make_documents(spark, rows[:1]))
    ) == row_multiset(row for row in expected if row[0] == 0)


def test_rare_shape_lookup_does_not_shuffle_one_row_per_occurrence(spark):
    texts = [generate_markov_text(n, 500) for n in range(200)]
    docs = make_documents(spark, [(n, text, "aa") for n, text in enumerate(texts)])
    scored_df = fit_kneser_ney(docs, broadcast_entries=0).perplexities(docs)
    assert (
        0
        < count_shuffled_rows(scored_df)
        < sum(len(text.split()) for text in texts) / 10
    )


def test_small_vocabulary_trigrams_hash_evenly_across_buckets():
    first, second, third = np.indices((60, 60, 60)).reshape(3, -1)
    keys = (first * NUM_SYMBOLS + second) * NUM_SYMBOLS + third
    assert (
        np.bincount(kneser_ney._hash_to_bucket(keys, 4096)).max() < 2 * len(keys) / 4096
    )


def test_shape_trigram_interpolation_is_cached_across_slices(spark, monkeypatch):
    texts = [generate_markov_text(n) for n in range(30)]
    original_interpolate = kneser_ney._interpolate
    batch_sizes = []
    broadcast_model = fit_kneser_ney(
        make_documents(spark, [(n, text, "aa") for n, text in enumerate(texts)])
    ).resident.value

    def spy_interpolate(terms):
        batch_sizes.append(terms.shape[1])
        return original_interpolate(terms)

    monkeypatch.setattr(kneser_ney, "_interpolate", spy_interpolate)
    reference_model = ReferenceKneserNeyModel(texts)
    for text in 2 * texts:
        _, [num_trigrams], [log_sum], _, _ = broadcast_model.partial_scores(
            EncodedWords.of(pa.array([text])), pa.array(["aa"])
        )
        assert math.exp(-log_sum / num_trigrams) == pytest.approx(
            reference_model.perplexity(text)
        )
    assert sum(batch_sizes) == len(reference_model.counts[3])


def build_full_vocab_reference_model(texts: list[str]) -> ReferenceKneserNeyModel:
    return ReferenceKneserNeyModel(
        texts,
        min_count=1,
        symbols=len({word for text in texts for word in text.split()}) + 2,
    )


@pytest.mark.parametrize("broadcast_entries", [0, 300, 10**6])
def test_leave_one_out_perplexities_match_reference(spark, broadcast_entries):
    rows = [(n, random_text(n), "aa") for n in range(20)] + [
        (n, generate_markov_text(n), None) for n in range(20, 40)
    ]
    rows += [
        rows[0],
        (40, f"{random_text(1)} once", "aa"),
        (41, "", "aa"),
        (42, "so so so so", "aa"),
        (43, "alone", "bb"),
    ]
    rows += [(n, f"aa {random_text(n, 20)} aa aa {WORDS[0]}", "aa") for n in (44, 45)]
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
    actual = (
        fit_word_model(docs, True, broadcast_entries)
        .perplexities(docs)
        .select("doc_id", "perplexity")
        .collect()
    )
    assert len(actual) == len(rows) and dict(actual) == pytest.approx(expected)


def test_word_model_distinguishes_20_000_rare_words(spark):
    rows = [
        (n, " ".join(f"w{100 * n + offset}x" for offset in range(100)))
        for n in range(200)
    ]
    unseen_rows = [(200, "w1x w2x w3x"), (201, "w3x w2x w1x"), (202, "v1x v2x v3x")]
    reference_model = build_full_vocab_reference_model([text for _, text in rows])
    model = fit_word_model(make_documents(spark, rows), broadcast_entries=100)
    actual = dict(
        model.perplexities(make_documents(spark, unseen_rows))
        .select("doc_id", "perplexity")
        .collect()
    )
    assert actual == pytest.approx(
        {doc_id: reference_model.perplexity(text) for doc_id, text in unseen_rows}
    )
    assert 10 * actual[200] < min(actual[201], actual[202])


def test_rejects_gibberish_with_normal_shape_perplexity(spark):
    # All texts are synthetic. Common words alternate with content words so rare that the shape model sees only their word shape.
    def make_text(seed: int, phrases: list[str]) -> str:
        rng = random.Random(seed)
        return " ".join(f"{rng.choice(WORDS[:10])} {phrase}" for phrase in phrases)

    def sample_phrases(seed: int, stem: str) -> list[str]:
        return [
            f"{stem}{n}a {stem}{n}b"
            for n in random.Random(seed).sample(range(3000), 50)
        ]

    rows = [(n, make_text(n, sample_phrases(n, "w"))) for n in range(400)] + [
        (1000, make_text(1000, sample_phrases(1000, "zq")))
    ]
    [rejected] = (
        quality.evaluate_quality(make_documents(spark, rows))
        .filter("not kept")
        .collect()
    )
    assert (
        rejected.doc_id == 1000
        and rejected.perplexity > rejected.band_high * rejected.margin
    )
    assert rejected.shape_low < rejected.shape_perplexity < rejected.shape_high


def test_keeps_text_below_perplexity_band_only_when_caused_by_duplicates(spark):
    rows = [(n, random_text(n), "aa") for n in range(6)] + [
        (n, random_text(0), "aa") for n in range(6, 9)
    ]
    quality_df = quality.evaluate_quality(
        make_documents(spark, rows), bands={"aa": (20, 10**9)}
    )
    assert row_multiset(quality_df.select(F.col("perplexity") < 20, "kept")) == {
        (True, True): 4,
        (False, True): 5,
    }
    assert (
        quality.drop_low_quality(
            make_documents(spark, rows), bands={"aa": (10**6, 10**9)}
        ).collect()
        == []
    )


def test_per_language_bands_reject_high_and_low_outliers_but_keep_duplicates(spark):
    # The scrambled text and the menu are synthetic test data.
    scrambled_text = " ".join(random.Random(0).choices(WORDS[:40], k=100))
    menu_text = " | ".join(f"item{n}x" for n in range(100))
    rows = [(n, generate_markov_text(n), "strict") for n in range(300)] + [
        (n, random_text(n), "loose") for n in range(300, 600)
    ]
    rows += [
        (n, f"{random_text(7, 300)} {WORDS[n - 600]}", "loose") for n in range(600, 900)
    ]
    rows += [
        (1000, scrambled_text, "strict"),
        (1001, scrambled_text, "loose"),
        (1002, menu_text, "loose"),
        (1003, menu_text, "rare"),
    ]
    docs = make_documents(spark, rows)
    model = quality.fit_quality_model(docs, for_itself=True)
    rejected = {
        row.doc_id: row
        for row in quality.evaluate_quality(docs, model).filter("not kept").collect()
    }
    assert rejected.keys() == {1000, 1002}
    assert rejected[1000].perplexity > rejected[1000].band_high
    assert rejected[1002].shape_perplexity < rejected[1002].shape_low
    custom_bands_df = quality.evaluate_quality(
        docs, model, bands={"strict": (1, 10**9), "rare": (50, 60)}
    )
    assert {row.doc_id for row in custom_bands_df.filter("not kept").collect()} == {
        1002,
        1003,
    }


def test_rejects_junk_below_shape_band_despite_higher_own_shape_perplexity(spark):
    # The junk is synthetic: one sentence followed by unique words that alternate between two word shapes.
    def make_junk_text(seed: int) -> str:
        return " ".join(
            [
                generate_markov_text(seed, 25),
                *(f"x{seed}w{n}{'&7'[n % 2]}" for n in range(100)),
            ]
        )

    rows = [(n, generate_markov_text(n), "aa") for n in range(200)] + [
        (n, make_junk_text(n), "aa") for n in range(1000, 1020)
    ]
    results = quality.evaluate_quality(
        make_documents(spark, rows), bands={"aa": (1, 10**9)}
    ).collect()
    for row in (row for row in results if row.doc_id >= 1000):
        assert row.shape_perplexity < row.shape_low < row.own_shape_perplexity
    assert {row.doc_id for row in results if not row.kept} == set(range(1000, 1020))


def test_base_rules_at_threshold_boundaries(spark):
    def make_text(num_distinct: int, num_repeated: int) -> str:
        return " ".join([*WORDS[:num_distinct], *["again"] * num_repeated])

    rows = [
        (1, make_text(49, 0)),
        (2, make_text(50, 0)),
        (3, make_text(30, 30)),
        (4, make_text(30, 31)),
    ]
    quality_df = quality.evaluate_quality(make_documents(spark, rows)).select(
        "doc_id", "base_failed", "kept"
    )
    assert row_multiset(quality_df) == row_multiset(
        [(1, True, False), (2, False, True), (3, False, True), (4, True, False)]
    )


def test_evaluates_and_filters_edge_case_rows_individually(spark):
    rows = [*EDGE_CASE_ROWS, (101, "too short")]
    docs = make_documents(spark, rows, clashing=True)
    model = quality.fit_quality_model(docs)
    quality_df = quality.evaluate_quality(docs, model)
    quality_df = quality_df.drop(
        "lang",
        "perplexity",
        "own_perplexity",
        "band_low",
        "band_high",
        "kept",
        "margin",
    )
    quality_df = quality_df.drop(
        "unigram_perplexity",
        "shape_perplexity",
        "own_shape_perplexity",
        "shape_low",
        "shape_high",
    )
    assert row_multiset(quality_df) == row_multiset(
        expected_base_quality_row(*row) for row in rows
    )
    expected_rows = [
        row for row in EDGE_CASE_ROWS[len(EDGE_CASE_TEXTS) - 1 :] if row[1]
    ]
    assert row_multiset(quality.drop_low_quality(docs, model)) == row_multiset(
        (*row, None, *CONFLICTING_COLUMNS) for row in expected_rows
    )


def test_peak_disk_usage_is_bounded_when_all_trigrams_are_rare(spark):
    # The random words are synthetic test data.
    rows = [
        (n, " ".join(f"word{k}" for k in random.Random(n).sample(range(50_000), 500)))
        for n in range(1000)
    ]
    docs, results = make_documents(spark, rows), []
    peak_bytes = measure_peak_disk_bytes(
        spark, lambda: results.extend(quality.evaluate_quality(docs).collect())
    )
    assert row_multiset((row.doc_id, row.n_words) for row in results) == row_multiset(
        (n, 500) for n in range(1000)
    )
    assert 0 < peak_bytes < 3 * sum(len(text) for _, text in rows)


def test_peak_disk_usage_is_bounded_when_all_words_are_frequent(spark):
    # The random words are synthetic test data.
    rows = [
        (n, " ".join(f"word{k}" for k in random.Random(n).choices(range(60), k=500)))
        for n in range(2000)
    ]
    docs, results = make_documents(spark, rows), []
    peak_bytes = measure_peak_disk_bytes(
        spark, lambda: results.extend(quality.evaluate_quality(docs).collect())
    )
    assert row_multiset(
        (row.doc_id, row.n_words, row.kept) for row in results
    ) == row_multiset((n, 500, True) for n in range(2000))
    assert 0 < peak_bytes < 1.5 * sum(len(text) for _, text in rows)


def test_evaluate_quality_scans_input_once_for_size_and_once_to_tokenize(spark):
    rows = [(n, random_text(n), "aa") for n in range(30)]
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    docs = make_documents(spark, rows)
    quality_df = quality.evaluate_quality(docs.mapInArrow(count_rows, docs.schema))
    actual = dict(quality_df.select("doc_id", "shape_perplexity").collect())
    assert rows_read.value == 2 * len(rows)
    expected_df = fit_kneser_ney(docs, for_itself=True).perplexities(docs)
    assert actual == pytest.approx(
        dict(expected_df.select("doc_id", "perplexity").collect())
    )


def test_empty_input(no_docs):
    model = quality.fit_quality_model(no_docs)
    assert (
        quality.evaluate_quality(no_docs, model).collect()
        == quality.drop_low_quality(no_docs, model).collect()
        == []
    )


def test_job_keeps_high_quality_and_rejects_low_quality_documents(
    spark, sample_dir, sample_texts, sample_labels
):
    rows = jobs.quality_verdicts(spark, sample_dir).collect()
    assert row_multiset(row[:7] for row in rows) == row_multiset(
        expected_base_quality_row(*row) for row in sample_texts.items()
    )
    base_passed_rows = [
        row for row in rows if not row.base_failed and row.doc_id in sample_labels
    ]
    confusion_matrix = row_multiset(
        (sample_labels[row.doc_id]["quality"], row.kept) for row in base_passed_rows
    )
    assert (
        confusion_matrix[1, False] <= 0.01 * confusion_matrix[1, True]
        and confusion_matrix[0, False] > 10 * confusion_matrix[0, True]
    )
