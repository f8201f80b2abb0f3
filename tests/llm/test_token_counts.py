import pytest

from cabpulse.llm import jobs
from cabpulse.llm.token_counts import count_tokens, count_pre_token_pieces
from cabpulse.llm.tokenizer import resolve_tokenizer_path
from tests.llm.support import EDGE_CASE_ROWS, row_multiset, make_documents, library_ids


@pytest.mark.parametrize("broadcast", [0, 50])
def test_edge_case_counts_match_library_regardless_of_broadcast_size(
    odd_docs, any_tokenizer, broadcast
):
    expected = [
        (doc_id, len((text or "").encode()), len(library_ids(any_tokenizer, text)))
        for doc_id, text in EDGE_CASE_ROWS
    ]
    assert row_multiset(
        count_tokens(odd_docs, any_tokenizer, broadcast)
    ) == row_multiset(expected)


def test_pre_tokens_are_aggregated_across_corpus(spark, word_tokenizer):
    docs_df = make_documents(spark, [(1, "The cat, the zzqx"), (2, "cat\ncat")])
    num_pieces = len(library_ids(word_tokenizer, "zzqx"))
    actual_df = count_pre_token_pieces(docs_df, word_tokenizer).select(
        "pre_token", "occurrences", "pieces"
    )
    assert num_pieces > 1 and row_multiset(actual_df) == row_multiset(
        [("the", 2, 1), ("cat", 3, 1), (",", 1, 1), ("zzqx", 1, num_pieces)]
    )


def test_empty_input(no_docs, word_tokenizer):
    assert count_tokens(no_docs, word_tokenizer).collect() == []


def test_job_counts_match_library_on_sample_data(
    spark, sample_dir, sample_texts, tokenizer_dir
):
    path = resolve_tokenizer_path(jobs.BYTE_TOKENIZER, tokenizer_dir)
    counts = [
        (doc_id, len(text.encode()), len(library_ids(path, text)))
        for doc_id, text in sample_texts.items()
    ]
    assert row_multiset(jobs.document_token_counts(spark, sample_dir)) == row_multiset(
        (*row, row[2] > 1024) for row in counts
    )
