import pytest
from pyspark.sql import functions as F

from cabpulse.llm import fingerprints
from tests.llm.support import (
    EDGE_CASE_ROWS,
    row_multiset,
    make_documents,
    get_physical_plan,
    random_text,
    uses_python_udf,
    words_of,
)


def shingles(text: str | None) -> set[tuple[str, ...]]:
    words = words_of(text)
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))}


def estimate_pair_similarities(spark, pairs, k=fingerprints.SKETCH_SIZE):
    comparison_df = fingerprints.compare_columns(
        spark.createDataFrame(pairs, "a string, b string"), "a", ["b"], k
    )
    estimates_df = comparison_df.select(
        "b.resemblance", "b.containment", "a.distinct_shingles"
    )
    assert get_physical_plan(estimates_df).count("regexp_extract_all") == 2
    return [tuple(row) for row in estimates_df.collect()]


def test_similarity_is_exact_for_small_sets(spark):
    expected_by_pair = {
        ("a b c d e f g", "b  c d\ne f g h i"): (2 / 5, 2 / 3, 3),
        ("a b", "a b"): (1, 1, 1),
        ("a b", "ab"): (0, 0, 1),
        ("a a a a a a a a", "a a a a a"): (1, 1, 1),
        (None, " "): (1, 1, 0),
        ("", "word"): (0, 1, 0),
        ("word", None): (0, 0, 1),
    }
    assert estimate_pair_similarities(spark, list(expected_by_pair)) == [
        pytest.approx(values) for values in expected_by_pair.values()
    ]


def test_estimates_for_large_sets_are_within_error_bounds(spark):
    pairs = [
        (
            f"{random_text(n, 500 * n)} {random_text(20, 3000)}",
            f"{random_text(20, 3000)} {random_text(30 + n, 2000)}",
        )
        for n in range(8)
    ]
    for (text_a, text_b), (resemblance, containment, distinct_count) in zip(
        pairs, estimate_pair_similarities(spark, pairs, k=512)
    ):
        a, b = shingles(text_a), shingles(text_b)
        assert resemblance == pytest.approx(len(a & b) / len(a | b), abs=0.07)
        assert containment == pytest.approx(len(a & b) / len(a), abs=0.08)
        assert distinct_count == pytest.approx(len(a), rel=0.15)


def test_containment_is_null_when_no_hash_is_in_sampled_range(spark):
    assert (
        estimate_pair_similarities(
            spark, [("one short phrase of five", random_text(1, 20_000))], k=4
        )[0][1]
        is None
    )


def test_merged_chunk_sketches_match_full_document_sketch(spark):
    words = random_text(5, 2000).split()
    chunks = [
        (doc_id, " ".join(words[start : start + 104]))
        for doc_id in (1, None)
        for start in range(0, 1996, 100)
    ] + [(2, "")]
    full_docs = [(1, " ".join(words)), (None, " ".join(words)), (2, "")]
    merged_df = fingerprints.merge_sketches(
        fingerprints.sketch_documents(make_documents(spark, chunks)), ["doc_id"]
    )
    expected_df = fingerprints.sketch_documents(
        make_documents(spark, full_docs)
    ).select("doc_id", "sketch")
    assert dict(merged_df.collect()) == dict(expected_df.collect())
    assert "Partial" in get_physical_plan(merged_df) and not uses_python_udf(merged_df)


def test_sketch_is_prefix_of_larger_sketch_and_round_trips_through_hex(odd_docs):
    small_sketch, large_sketch = (
        fingerprints.compute_sketch(F.col("text"), k) for k in (16, 64)
    )
    for row in odd_docs.select(
        small_sketch,
        large_sketch,
        fingerprints.sketch_from_hex(fingerprints.sketch_to_hex(small_sketch)),
    ).collect():
        assert row[0] == row[1][:16] == row[2] == sorted(set(row[0]))


def test_sketches_edge_case_rows_without_python_udf(odd_docs):
    sketches_df = fingerprints.sketch_documents(odd_docs)
    sizes = row_multiset(sketches_df.select("doc_id", F.size("sketch")))
    assert sizes == row_multiset(
        (doc_id, min(128, len(shingles(text)))) for doc_id, text in EDGE_CASE_ROWS
    )
    assert not uses_python_udf(sketches_df)


def test_empty_input(no_docs):
    assert (
        fingerprints.merge_sketches(
            fingerprints.sketch_documents(no_docs), ["doc_id"]
        ).collect()
        == []
    )
