"""Toxicity scoring tests. The insults and their obfuscated variants are synthetic test data."""

import random
import zlib
from itertools import product

import numpy as np
import pyarrow as pa
import pytest

from cabpulse.llm import jobs
from cabpulse.llm.deobfuscation import get_channel_candidates, restore_texts
from cabpulse.llm.toxicity import drop_toxic, fit_toxicity, score_toxicity
from tests.llm.support import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_ROWS,
    row_multiset,
    make_documents,
    random_text,
)

INSULTS = ["idiot", "stupid", "loser", "worthless"]
NON_TOXIC_TEXT = "you are a good friend and i will see it in the street"
OBFUSCATED_INSULTS = {
    "1d10t": "idiot",
    "ID!OT": "idiot",
    "$tup1d": "stupid",
    "l0s3r!!": "loser",
    "w0rthl3$$": "worthless",
    "worthle55": "worthless",
    "i d i o t": "idiot",
    "a l o s e r.": "a loser",
    "s.t.u.p.i.d": "stupid",
    "l-0-s-3-r": "loser",
    "stuuuuupiiiid": "stupid",
    "looooser": "loser",
    "goooood": "good",
    "ｉｄｉｏｔ": "idiot",
}
LABELS_SCHEMA = "doc_id bigint, toxic int"


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (
            n,
            f"{random_text(n, 40)} {NON_TOXIC_TEXT} {INSULTS[n // 3 % 4] if n % 3 == 0 else ''}",
        )
        for n in range(600)
    ]
    labels = [(n, int(n % 3 == 0)) for n in range(500)] + [(None, 1), (1, None), (0, 0)]
    return fit_toxicity(
        make_documents(spark, rows), spark.createDataFrame(labels, LABELS_SCHEMA)
    )


def test_restores_obfuscated_words(model):
    assert (
        dict(
            zip(
                OBFUSCATED_INSULTS,
                model.characters.restore(
                    pa.array(list(OBFUSCATED_INSULTS))
                ).to_pylist(),
            )
        )
        == OBFUSCATED_INSULTS
    )


def test_restores_insults_at_any_offset_in_long_obfuscated_text(model):
    texts = ["a " * n + "w o r t h l e s s" for n in range(50, 200)]
    assert all(
        text.endswith("worthless")
        for text in model.characters.restore(pa.array(texts)).to_pylist()
    )
    long_texts = pa.array(["s t u p 1 d " * 500, "st" + "u" * 1000 + "pid"])
    assert model.characters.restore(long_texts).to_pylist() == [
        " ".join(["stupid"] * 500),
        "stupid",
    ]


def test_plain_text_is_only_lowercased_and_stripped_of_punctuation(spark, model):
    rows = [
        (1, f"{NON_TOXIC_TEXT.title()}! In 2024, 日本語 café."),
        (2, random_text(900)),
        (3, None),
    ]
    restored_df = restore_texts(make_documents(spark, rows), model.characters).select(
        "doc_id", "text"
    )
    assert row_multiset(restored_df) == row_multiset(
        [(1, f"{NON_TOXIC_TEXT} in 2024 日本語 café"), (2, random_text(900)), (3, "")]
    )


def test_viterbi_finds_highest_scoring_path(model):
    def compute_log_probability(text: str) -> float:
        total, history = 0.0, 0
        for symbol in (ord(char) - 96 if char.isalpha() else 0 for char in text):
            ngram = history * 32 + symbol
            total += model.characters.log_probability[ngram] if ngram else 0
            history = ngram % 32**3 if symbol else 0
        return total

    rng = random.Random(0)
    segments = [
        "".join(rng.choices("idotts10$!. ", k=rng.randint(1, 6))) for _ in range(150)
    ]
    for segment, decoded in zip(
        segments, model.characters.decode(pa.array(segments)).to_pylist()
    ):
        code_points = np.array([*map(ord, segment), 32], np.uint16)
        candidates = zip(
            *get_channel_candidates(code_points, np.array([0, len(code_points)]))
        )
        arcs = [
            [
                (chr(char).strip("\0"), cost)
                for char, cost in zip(*options)
                if cost < np.inf
            ]
            for options in candidates
        ]
        paths = [
            ("".join(char for char, _ in path), sum(cost for _, cost in path))
            for path in product(*arcs)
        ]
        scores = [(compute_log_probability(text) - cost, text) for text, cost in paths]
        assert max(score for score, text in scores if text == decoded) == pytest.approx(
            max(scores)[0], abs=1e-3
        )


def test_detects_obfuscations_unseen_in_training(spark, model):
    expected_by_text = {
        f"{random_text(700 + n)} {word} {random_text(n)}": OBFUSCATED_INSULTS[word]
        != "good"
        for n, word in enumerate(OBFUSCATED_INSULTS)
    }
    expected_by_text |= {
        f"{random_text(800, 200_000)} 1d10t": True,
        random_text(801, 200_000): False,
    }
    scores = dict(
        score_toxicity(
            make_documents(spark, list(enumerate(expected_by_text))), model
        ).collect()
    )
    assert [scores[n] >= 0.5 for n in range(len(expected_by_text))] == list(
        expected_by_text.values()
    )


def test_drop_toxic_preserves_edge_case_rows_and_columns(spark, model):
    docs_df = make_documents(
        spark, [*EDGE_CASE_ROWS, (100, "you 1d10t"), (None, "loser")], clashing=True
    )
    assert row_multiset(drop_toxic(docs_df, model)) == row_multiset(
        (*row, None, *CONFLICTING_COLUMNS) for row in EDGE_CASE_ROWS
    )
    assert all(0 <= row.score <= 1 for row in score_toxicity(docs_df, model).collect())


@pytest.mark.parametrize("labels", [[], [(0, 0), (3, 0), (12, 0), (100, 0)]])
def test_scores_are_zero_without_positive_labels(spark, odd_docs, labels):
    fitted_model = fit_toxicity(odd_docs, spark.createDataFrame(labels, LABELS_SCHEMA))
    assert row_multiset(score_toxicity(odd_docs, fitted_model)) == row_multiset(
        (doc_id, 0.0) for doc_id, _ in EDGE_CASE_ROWS
    )


def test_empty_input(spark, no_docs):
    fitted_model = fit_toxicity(no_docs, spark.createDataFrame([(1, 1)], LABELS_SCHEMA))
    assert (
        score_toxicity(no_docs, fitted_model).collect()
        == drop_toxic(no_docs, fitted_model).collect()
        == []
    )


def test_job_is_accurate_on_held_out_labels(
    spark, sample_dir, sample_texts, sample_labels
):
    rows = jobs.toxicity_scores(spark, sample_dir).collect()
    assert {row.doc_id: row.held_out for row in rows} == {
        n: zlib.crc32(b"%d" % n) % 5 == 0 for n in sample_texts
    }
    held_out = [row for row in rows if row.held_out and row.doc_id in sample_labels]
    confusion_matrix = row_multiset(
        (sample_labels[row.doc_id]["toxic"], row.predicted) for row in held_out
    )
    assert (
        confusion_matrix[0, 1] <= 0.02 * confusion_matrix[0, 0]
        and confusion_matrix[1, 1] >= 4 * confusion_matrix[1, 0]
        and confusion_matrix[1, 1] > 0
    )
