import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from cabpulse.llm import jobs
from cabpulse.llm.binning import best_fit_decreasing
from cabpulse.llm.packing import pack_sequences
from tests.llm.support import EDGE_CASE_ROWS, row_multiset, make_documents, library_ids


def get_validated_sequence_lengths(rows, capacity: int) -> list[int]:
    """Return the sorted sequence lengths, asserting that no sequence has gaps or overlaps or exceeds capacity."""
    sequence_lengths = defaultdict(int)
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert max(sequence_lengths.values()) <= capacity
    return sorted(sequence_lengths.values())


def expected_pieces(tokenizer_path: str, rows):
    for doc_id, text in rows:
        token_ids = np.array([*library_ids(tokenizer_path, text), 0], "<u4")
        for piece, start in enumerate(range(0, len(token_ids), 2048)):
            yield doc_id, piece, start, len(
                token_ids[start : start + 2048]
            ), zlib.crc32(token_ids[start : start + 2048].tobytes())


def create_lengths_df(spark, lengths):
    return spark.createDataFrame(list(enumerate(lengths)), "n int, length int")


@given(capacity=st.integers(1, 70), shares=st.lists(st.floats(0, 1), max_size=60))
def test_segment_tree_best_fit_matches_linear_search(capacity, shares):
    sizes = np.array([max(1, round(share * capacity)) for share in shares], np.int64)
    bin_loads = []
    for size in sorted(sizes, reverse=True):
        candidate_loads = [load for load in bin_loads if load + size <= capacity]
        if candidate_loads:
            bin_loads[bin_loads.index(max(candidate_loads))] += size
        else:
            bin_loads.append(size)
    bin_ids, _ = best_fit_decreasing(sizes, capacity)
    assert sorted(np.bincount(bin_ids, sizes)) == sorted(bin_loads)


def test_best_fit_decreasing_raises_on_oversized_item():
    with pytest.raises(ValueError):
        best_fit_decreasing(np.array([3, 11]), 10)


def test_merges_underfull_bins_across_partitions(spark):
    placements = pack_sequences(
        create_lengths_df(spark, [2] * 32), capacity=100, partition_items=4, fan_in=2
    ).collect()
    assert get_validated_sequence_lengths(placements, 100) == [64]


def test_hierarchical_packing_stays_close_to_lower_bound(spark):
    sizes = [
        min(200, 1 + int(random.Random(n).expovariate(1 / 50))) for n in range(3000)
    ]
    placements = pack_sequences(
        create_lengths_df(spark, sizes), capacity=200, partition_items=200, fan_in=4
    ).collect()
    assert row_multiset(row[:2] for row in placements) == row_multiset(enumerate(sizes))
    assert (
        len(get_validated_sequence_lengths(placements, 200)) <= 1.01 * sum(sizes) / 200
    )


def test_preserves_bins_that_cannot_be_merged(spark):
    placements = pack_sequences(
        create_lengths_df(spark, [6] * 90), capacity=10, partition_items=30, fan_in=3
    ).collect()
    assert get_validated_sequence_lengths(placements, 10) == [6] * 90


def test_invalid_lengths_get_null_offsets_and_other_columns_pass_through(spark):
    rows = [(length, "i", "p", "b", "old", "old") for length in (None, 0, 11, 10)]
    schema = "length int, item string, piece string, bin string, offset string, sequence_id string"
    placements_df = pack_sequences(
        spark.createDataFrame(rows, schema), capacity=10
    ).drop("sequence_id")
    assert row_multiset(placements_df) == row_multiset(
        (length, "i", "p", "b", 0 if length == 10 else None) for length, *_ in rows
    )


def test_splits_only_documents_exceeding_capacity(spark, word_tokenizer):
    docs = make_documents(
        spark, [(num_words, "the " * num_words) for num_words in (2047, 2048, 4095)]
    )
    pieces_df = jobs.build_packing_plan(docs).select(
        "doc_id", "piece", "start", "length"
    )
    expected = [
        (2047, 0, 0, 2048),
        (2048, 0, 0, 2048),
        (2048, 1, 2048, 1),
        (4095, 0, 0, 2048),
        (4095, 1, 2048, 2048),
    ]
    assert row_multiset(pieces_df) == row_multiset(expected)


def test_packs_all_edge_case_rows(odd_docs, word_tokenizer):
    placements = jobs.build_packing_plan(odd_docs).collect()
    assert row_multiset(row[:5] for row in placements) == row_multiset(
        expected_pieces(word_tokenizer, EDGE_CASE_ROWS)
    )
    assert sum(get_validated_sequence_lengths(placements, 2048)) == sum(
        row.length for row in placements
    )


def test_empty_input(no_docs, word_tokenizer):
    assert jobs.build_packing_plan(no_docs).collect() == []


def test_job_packs_sample_with_high_utilization(
    spark, sample_dir, sample_texts, word_tokenizer
):
    placements = jobs.packed_sequences(spark, sample_dir).collect()
    assert row_multiset(row[:5] for row in placements) == row_multiset(
        expected_pieces(word_tokenizer, sample_texts.items())
    )
    assert np.mean(get_validated_sequence_lengths(placements, 2048)) > 0.99 * 2048
