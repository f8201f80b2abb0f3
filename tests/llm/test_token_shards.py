from collections import defaultdict

import numpy as np

from cabpulse.llm import jobs
from cabpulse.llm.token_shards import read_shard, write_token_shards
from tests.llm.support import EDGE_CASE_ROWS, row_multiset, make_documents, library_ids


def read_stored_pieces(output_dir, index):
    shards = {
        name: read_shard(str(output_dir), name) for name in {row.shard for row in index}
    }
    for row in index:
        ids = shards[row.shard]["ids"][row.row, row.offset : row.offset + row.length]
        yield row.doc_id, row.start, tuple(ids.tolist())


def test_small_shard_has_expected_layout(spark, word_tokenizer, tmp_path):
    (a,), (b,), (c,) = (library_ids(word_tokenizer, word) for word in "abc")
    docs_df = make_documents(
        spark, [(1, "a a a a a a a"), (2, "b b"), (3, "c c c")], partitions=1
    )
    index = write_token_shards(
        docs_df, word_tokenizer, str(tmp_path / "a b"), capacity=6, end_id=1, pad_id=9
    ).collect()
    shard = read_shard(str(tmp_path / "a b"), index[0].shard)
    assert shard["ids"].tolist() == [[a] * 6, [c, c, c, 1, a, 1], [b, b, 1, 9, 9, 9]]
    assert shard["position_ids"].tolist() == [
        [0, 1, 2, 3, 4, 5],
        [0, 1, 2, 3, 0, 1],
        [0, 1, 2, 0, 1, 2],
    ]
    assert shard["cu_seqlens"].tolist() == [0, 6, 10, 12, 15, 18]
    assert shard["row_lengths"].tolist() == [6, 6, 3]
    assert (
        np.load(
            tmp_path / "a b" / "shards" / f"{index[0].shard}.ids.npy", mmap_mode="r"
        ).dtype
        == np.uint16
    )


def test_edge_case_rows_are_written_without_data_loss(
    odd_docs, any_tokenizer, tmp_path
):
    index = write_token_shards(
        odd_docs, any_tokenizer, str(tmp_path), capacity=300
    ).collect()
    tokenized_docs = [
        (doc_id, (*library_ids(any_tokenizer, text), 0))
        for doc_id, text in EDGE_CASE_ROWS
    ]
    expected = [
        (doc_id, start, ids[start : start + 300])
        for doc_id, ids in tokenized_docs
        for start in range(0, len(ids), 300)
    ]
    assert row_multiset(read_stored_pieces(tmp_path, index)) == row_multiset(expected)


def test_large_partition_is_split_into_multiple_shards(spark, word_tokenizer, tmp_path):
    docs_df = make_documents(
        spark, [(n, "international " * 1000) for n in range(700)], partitions=1
    )
    index = write_token_shards(
        docs_df, word_tokenizer, str(tmp_path), shard_tokens=100_000
    ).collect()
    assert len({row.shard for row in index}) > 1 and sorted(
        row.doc_id for row in index
    ) == list(range(700))


def test_write_is_idempotent(spark, word_tokenizer, tmp_path):
    docs_df = make_documents(spark, [(n, f"text {n}") for n in range(9)], partitions=1)
    original_index = row_multiset(
        write_token_shards(docs_df, word_tokenizer, str(tmp_path))
    )
    original_files = {file: file.read_bytes() for file in tmp_path.glob("shards/*.npy")}
    # Simulate a job failure before the index is committed.
    (tmp_path / "index").rename(tmp_path / "_uncommitted")
    assert (
        row_multiset(write_token_shards(docs_df, word_tokenizer, str(tmp_path)))
        == original_index
    )
    assert {
        file: file.read_bytes() for file in tmp_path.glob("shards/*.npy")
    } == original_files


def test_empty_input(no_docs, word_tokenizer, tmp_path):
    assert write_token_shards(no_docs, word_tokenizer, str(tmp_path)).collect() == []
    assert list(tmp_path.glob("shards/*")) == []


def test_sample_data_round_trips_through_shards(
    spark, sample_dir, sample_texts, word_tokenizer, tmp_path
):
    restored = defaultdict(tuple)
    for doc_id, _, ids in sorted(
        read_stored_pieces(
            tmp_path, jobs.training_shards(spark, sample_dir, tmp_path).collect()
        )
    ):
        restored[doc_id] += ids
    assert restored == {
        doc_id: (*library_ids(word_tokenizer, text), 0)
        for doc_id, text in sample_texts.items()
    }
