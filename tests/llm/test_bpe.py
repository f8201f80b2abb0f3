import re
from hashlib import sha256

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from cabpulse.llm import bpe, jobs, ragged
from cabpulse.llm.chunking import find_chunk_bounds
from cabpulse.llm.tokenizer import load_tokenizer
from tests.llm.support import (
    EDGE_CASE_ROWS,
    row_multiset,
    make_documents,
    library,
    library_ids,
    get_physical_plan,
    random_text,
)
from tests.llm.test_tokenizer import TEXTS


def split_into_chunks(*texts: str) -> list[str]:
    utf8, bounds = ragged.from_strings(pa.array(texts))
    return ragged.to_strings(utf8, find_chunk_bounds(utf8, bounds, 256)).to_pylist()


def test_chunk_boundaries_are_content_defined():
    text = random_text(7, 3000).replace("a", "ä")
    chunks = split_into_chunks(text)
    shifted_chunks = split_into_chunks(f"a new beginning {text}")
    assert "".join(chunks) == text and len(chunks) > 30
    assert chunks[2:] == shifted_chunks[-len(chunks[2:]) :]
    assert split_into_chunks("another document", text)[1:] == chunks


@settings(max_examples=300, deadline=None)
@given(texts=TEXTS, cuts=st.sets(st.integers(0, 200)))
def test_repairs_arbitrary_chunk_boundaries(any_tokenizer, texts, cuts):
    tokenizer = load_tokenizer(any_tokenizer)
    utf8, text_bounds = ragged.from_strings(pa.array(texts, pa.string()))
    char_boundaries = [
        offset for offset in cuts if offset < len(utf8) and utf8[offset] & 0xC0 != 0x80
    ]
    bounds = np.union1d(np.array(char_boundaries, np.int64), text_bounds)
    ids = bpe.repair_chunk_boundaries(
        tokenizer,
        utf8,
        text_bounds,
        bounds,
        tokenizer.encode(ragged.to_strings(utf8, bounds)),
    )
    assert ids.to_pylist() == [list(library_ids(any_tokenizer, text)) for text in texts]


def test_edge_case_round_trip_matches_reference_tokenizer(odd_docs, any_tokenizer):
    encoded_df = bpe.encode_documents(odd_docs, any_tokenizer, chunk_bytes=128)
    decoded_df = bpe.decode_documents(
        encoded_df.withColumn("copy", encoded_df["ids"]), any_tokenizer
    )
    expected_ids = [
        (doc_id, library_ids(any_tokenizer, text)) for doc_id, text in EDGE_CASE_ROWS
    ]
    expected = [
        (doc_id, ids, library(any_tokenizer).decode(list(ids), False))
        for doc_id, ids in expected_ids
    ]
    assert row_multiset(
        (row.doc_id, tuple(row.copy), row.decoded) for row in decoded_df.collect()
    ) == row_multiset(expected)


def test_reuses_only_chunks_shared_across_documents(spark, word_tokenizer):
    passage = random_text(10, 1500)
    rows = [
        (1, f"{random_text(11)} {passage}"),
        (2, f"{random_text(12, 77)} {passage} {random_text(13)}"),
        (3, random_text(14, 1500)),
    ]
    encoded_by_id = {
        row.doc_id: row
        for row in bpe.encode_documents(
            make_documents(spark, rows), word_tokenizer, 256
        ).collect()
    }
    assert (
        encoded_by_id[1].shared_chunks
        == encoded_by_id[2].shared_chunks
        >= len(split_into_chunks(passage)) - 3
    )
    assert encoded_by_id[3].shared_chunks == 0
    assert all(
        tuple(encoded_by_id[doc_id].ids) == library_ids(word_tokenizer, text)
        for doc_id, text in rows
    )


def test_encoding_without_broadcast_reuses_shuffle_and_matches_reference(
    unbroadcast, word_tokenizer
):
    encoded_df = bpe.encode_documents(
        make_documents(unbroadcast, EDGE_CASE_ROWS), word_tokenizer, decode=True
    )
    expected_ids = [
        (doc_id, library_ids(word_tokenizer, text)) for doc_id, text in EDGE_CASE_ROWS
    ]
    expected = [
        (doc_id, ids, library(word_tokenizer).decode(list(ids), False))
        for doc_id, ids in expected_ids
    ]
    assert row_multiset(
        (row.doc_id, tuple(row.ids), row.decoded) for row in encoded_df.collect()
    ) == row_multiset(expected)
    plan = get_physical_plan(encoded_df)
    assert (
        "Broadcast" not in plan
        and len(re.findall(r"ReusedExchange \[doc_id#\w+, text#", plan)) >= 1
    )


def test_decode_skips_null_and_unknown_ids(spark, any_tokenizer):
    rows = [(1, None, "old"), (2, [None, -1, 0, 10**6], "old")]
    df = spark.createDataFrame(rows, "n int, ids array<bigint>, decoded string")
    assert row_multiset(bpe.decode_documents(df, any_tokenizer)) == row_multiset(
        [(1, ""), (2, "!")]
    )


def test_empty_input_returns_no_rows(no_docs, word_tokenizer):
    assert (
        bpe.decode_documents(
            bpe.encode_documents(no_docs, word_tokenizer), word_tokenizer
        ).collect()
        == []
    )


def test_round_trip_job_digests_match_reference_tokenizer(
    spark, sample_dir, sample_texts, word_tokenizer
):
    def compute_digests(text):
        ids = list(library_ids(word_tokenizer, text))
        hash_inputs = " ".join(map(str, ids)), library(word_tokenizer).decode(
            ids, False
        )
        return len(ids), *(sha256(value.encode()).hexdigest() for value in hash_inputs)

    actual_df = jobs.bpe_round_trip(spark, sample_dir).drop("shared_chunks")
    assert row_multiset(actual_df) == row_multiset(
        (doc_id, *compute_digests(text)) for doc_id, text in sample_texts.items()
    )
