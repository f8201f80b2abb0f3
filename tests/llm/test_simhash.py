import random
import re

import numpy as np
import pyarrow as pa
import pytest
from xxhash import xxh64_intdigest

from cabpulse.llm import jobs, simhash
from cabpulse.llm.bitslice import find_close_pairs
from cabpulse.llm.components import find_component_roots
from tests.llm.support import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_ROWS,
    EDGE_CASE_TEXTS,
    row_multiset,
    make_documents,
    get_physical_plan,
    random_text,
    words_of,
)


def reference_fingerprint(text: str | None, width: int = 3) -> int:
    words = words_of(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    shingles = [
        words[i : i + width] for i in range(max(len(words) - width + 1, bool(words)))
    ]
    hashes = np.array(
        [xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * int((hashes >> bit & 1).sum()) > len(hashes)
    )


def reference_components(rows, radius: int = 3) -> list[tuple]:
    """Return each row's ID, fingerprint and minimum ID in its connected component, computed by brute force."""
    fingerprints = [reference_fingerprint(text) for _, text in rows]
    groups = {value: {value} for value in fingerprints}
    for left in groups:
        for right in groups:
            if (left ^ right).bit_count() <= radius and groups[left] is not groups[
                right
            ]:
                merged = groups[left] | groups[right]
                groups.update(dict.fromkeys(merged, merged))
    doc_fingerprints = [
        (doc_id, value) for (doc_id, _), value in zip(rows, fingerprints)
    ]
    return [
        (
            doc_id,
            value,
            min(
                (
                    other_id
                    for other_id, other_value in doc_fingerprints
                    if other_value in groups[value] and other_id is not None
                ),
                default=None,
            ),
        )
        for doc_id, value in doc_fingerprints
    ]


def collect_unsigned_rows(groups_df) -> list[tuple]:
    return [
        (row.doc_id, row.fingerprint % 2**64, row.component_id)
        for row in groups_df.collect()
    ]


def generate_near_duplicate_chain(count: int) -> list[tuple[int, str]]:
    """Generate texts that each differ from the previous one by one word, so components form long chains."""
    rng = random.Random(3)
    words = random_text(9, 400).split()
    texts = []
    for step in range(count):
        words[rng.randrange(len(words))] = f"new{step}"
        texts.append(" ".join(words))
    return list(zip(rng.sample(range(count), count), texts))


@pytest.mark.parametrize("width", [1, 3, 5])
def test_fingerprints_match_bitwise_majority_of_shingle_hashes(width):
    actual = simhash.fingerprints_of(
        pa.array([text or "" for text in EDGE_CASE_TEXTS]), width
    )
    assert actual.view(np.uint64).tolist() == [
        reference_fingerprint(text, width) for text in EDGE_CASE_TEXTS
    ]


@pytest.mark.parametrize("radius", [0, 1, 2, 3, 4, 7, 8, 30])
def test_find_close_pairs_matches_brute_force(radius):
    rng = random.Random(radius)
    centres = [rng.getrandbits(64) for _ in range(3)]
    flip_masks = (
        sum(1 << bit for bit in rng.sample(range(64), rng.randrange(radius + 2)))
        for _ in range(300)
    )
    fingerprints = [rng.choice(centres) ^ mask for mask in flip_masks]
    bucket_ends = np.repeat([1, 64, 65, 128, 300], [1, 63, 1, 63, 172])
    actual = [
        pair
        for i, j in find_close_pairs(
            np.array(fingerprints, np.uint64), bucket_ends, radius
        )
        for pair in zip(i, j)
    ]
    candidate_pairs = ((i, j) for i in range(300) for j in range(i + 1, bucket_ends[i]))
    assert (
        sorted(actual)
        == [
            (i, j)
            for i, j in candidate_pairs
            if (fingerprints[i] ^ fingerprints[j]).bit_count() <= radius
        ]
        != []
    )


def test_finds_component_roots_in_shuffled_chain_and_star_graphs(spark):
    chain = random.Random(1).sample(range(60), 60)
    edges = [(max(pair), min(pair)) for pair in zip(chain, chain[1:])] + [
        (900, leaf) for leaf in range(100, 400)
    ]
    roots_df = find_component_roots(
        spark.createDataFrame(edges, "node bigint, root bigint")
    )
    assert row_multiset(roots_df) == row_multiset(
        (node, 0 if node < 60 else 100)
        for node in [*range(1, 60), *range(101, 400), 900]
    )


def test_tiling_large_buckets_preserves_components(unbroadcast):
    rows = generate_near_duplicate_chain(150)
    expected = reference_components(rows)
    assert 1 < len({component for *_, component in expected}) < 75
    assert row_multiset(
        collect_unsigned_rows(
            simhash.simhash_groups(make_documents(unbroadcast, rows), tile_size=2)
        )
    ) == row_multiset(expected)


def test_edge_case_groups_match_reference(odd_docs):
    assert row_multiset(
        collect_unsigned_rows(simhash.simhash_groups(odd_docs))
    ) == row_multiset(reference_components(EDGE_CASE_ROWS))


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(odd_docs):
    deduplicated_df = simhash.drop_near_duplicates(odd_docs)
    duplicates = [
        (1, EDGE_CASE_TEXTS[1]),
        (2, EDGE_CASE_TEXTS[2]),
        (None, None),
        (100, random_text(1)),
        (2**63 - 1, random_text(5)),
    ]
    assert deduplicated_df.columns == odd_docs.columns
    assert row_multiset(deduplicated_df) == row_multiset(
        (*row, None, *CONFLICTING_COLUMNS)
        for row in (row_multiset(EDGE_CASE_ROWS) - row_multiset(duplicates)).elements()
    )


def test_heavily_duplicated_text_triggers_skew_join(unbroadcast):
    for setting in (
        "advisoryPartitionSizeInBytes",
        "skewJoin.skewedPartitionThresholdInBytes",
    ):
        unbroadcast.conf.set(f"spark.sql.adaptive.{setting}", "1k")
    unbroadcast.conf.set("spark.sql.adaptive.skewJoin.skewedPartitionFactor", "1.5")
    rows = [(n, random_text(n if n % 3 else 0, 12)) for n in range(6000)]
    groups_df = simhash.simhash_groups(make_documents(unbroadcast, rows, partitions=4))
    assert row_multiset(
        (row.doc_id, row.component_id) for row in groups_df.collect()
    ) == row_multiset((n, n % 3 and n) for n, _ in rows)
    assert "skew=true" in get_physical_plan(groups_df)


def test_empty_input(no_docs):
    assert (
        simhash.simhash_groups(no_docs).collect()
        == simhash.drop_near_duplicates(no_docs).collect()
        == []
    )


def test_job_matches_brute_force_on_sample_data(spark, sample_dir, sample_texts):
    expected = [
        (doc_id, f"{fingerprint:016x}", component_id)
        for doc_id, fingerprint, component_id in reference_components(
            list(sample_texts.items())
        )
    ]
    assert row_multiset(jobs.near_duplicate_groups(spark, sample_dir)) == row_multiset(
        expected
    )
