"""SimHash near-duplicate detection: group documents whose 64-bit fingerprints are within a small Hamming distance.

The search is exact. The bits are assigned round-robin to ``radius + 2`` blocks, so two fingerprints within the radius
match on at least two blocks and share the bucket for that block pair. Buckets are searched by bit-sliced comparison,
and each emits a spanning forest instead of all of its edges.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from cabpulse.llm import ragged
from cabpulse.llm.bitslice import find_close_pairs
from cabpulse.llm.components import find_component_roots, find_local_roots
from cabpulse.llm.selection import filter_by_row_keys
from cabpulse.llm.tables import select_id_and_text, sanitized_text
from cabpulse.llm.tasks import Columns, map_partitions, replace_column
from cabpulse.llm.words import split_words
from cabpulse.operators.joins import as_lookup
from cabpulse.sources.scratch import scratch_table

SHINGLE_WORDS = 3
RADIUS = 3
TILE_SIZE = 16_384

_SEED = 42
_BYTE_BITS = (np.arange(256)[:, None] >> np.arange(8) & 1).astype(np.float64)


def simhash_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    radius: int = RADIUS,
    tile_size: int = TILE_SIZE,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` (64 bits as a bigint) and ``component_id`` for every row.

    Fingerprints that differ in at most ``radius`` bits are connected, and ``component_id`` is the minimum ``doc_id``
    in the connected component. Fingerprints are deduplicated before the search. A bucket with more than ``tile_size``
    distinct fingerprints is split into tiles of about that size and searched in parallel; the result is unaffected.

    Null and blank texts have fingerprint 0 and are matched like any other. Long texts are not truncated. Duplicate
    rows are preserved, and sharing an id does not connect rows. ``component_id`` is null only if every id in the
    component is null. Other columns are dropped, and empty input returns an empty result.
    """
    grouped = _with_groups(
        select_id_and_text(docs), ["doc_id"], shingle_words, radius, tile_size
    )
    return grouped.select(
        "doc_id", "fingerprint", F.col("first.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    radius: int = RADIUS,
    tile_size: int = TILE_SIZE,
) -> DataFrame:
    """Keep exactly one row per ``simhash_groups`` component: the one with the minimum ``doc_id``, with all columns.

    Ties between equal or null ids are broken by a hash of the text, and remaining ties arbitrarily. All null and
    blank texts belong to the same component.
    """
    content_hash = F.xxhash64(sanitized_text())
    texts = select_id_and_text(docs, content_hash.alias("content"))
    grouped = _with_groups(
        texts, ["doc_id", "content"], shingle_words, radius, tile_size
    )
    is_canonical = F.col("doc_id").eqNullSafe(F.col("first.doc_id")) & (
        F.col("content") == F.col("first.content")
    )
    key_counts = grouped.groupBy(
        "doc_id", "content", is_canonical.alias("stays")
    ).count()
    duplicate_keys = scratch_table(key_counts.filter("count > 1 or not stays"))
    unique_docs = filter_by_row_keys(docs, content_hash, duplicate_keys, "anti")
    if duplicate_keys.filter("stays").isEmpty():
        return unique_docs
    tied_docs = filter_by_row_keys(
        docs, content_hash, duplicate_keys.filter("stays"), "semi"
    )
    deduplicated = tied_docs.groupBy("doc_id", content_hash).agg(
        F.first(F.struct(tied_docs["*"])).alias("row")
    )
    return unique_docs.union(deduplicated.select("row.*"))


def fingerprints_of(texts: pa.Array, shingle_words: int) -> np.ndarray:
    """Compute each text's SimHash: a bit is set if it is set in more than half of the shingles' XXH64 hashes.

    ASCII letters are lowercased, and a shingle's words are joined by one space. A text with fewer than
    ``shingle_words`` words forms a single shingle.
    """
    words, bounds = split_words(pc.ascii_lower(texts))
    word_counts = np.diff(bounds)
    shingle_counts = np.maximum(
        word_counts - shingle_words + 1, np.minimum(word_counts, 1)
    )
    starts = ragged.concat_ranges(bounds[:-1], shingle_counts)
    widths = np.repeat(np.minimum(word_counts, shingle_words), shingle_counts)
    shingles = pc.binary_join(
        ragged.to_lists(
            words.take(ragged.concat_ranges(starts, widths)),
            ragged.lengths_to_bounds(widths),
        ),
        " ",
    )
    shingle_bytes = shingles.view(pa.binary()).to_numpy(zero_copy_only=False)
    hashes = np.fromiter(
        map(xxh64_intdigest, shingle_bytes, repeat(_SEED)), "<u8", len(shingle_bytes)
    )
    # A histogram of each byte's values gives the counts for all eight of its bits in one pass.
    histogram_offsets = np.repeat(np.arange(len(texts)) * 256, shingle_counts)
    bit_counts = [
        np.bincount(histogram_offsets + byte, minlength=len(texts) * 256).reshape(
            -1, 256
        )
        @ _BYTE_BITS
        for byte in hashes.view(np.uint8).reshape(-1, 8).T
    ]
    return np.packbits(
        2 * np.hstack(bit_counts) > shingle_counts[:, None], bitorder="little"
    ).view("<i8")


def _with_groups(
    texts: DataFrame,
    order_cols: list[str],
    shingle_words: int,
    radius: int,
    tile_size: int,
) -> DataFrame:
    """Replace ``text`` with ``fingerprint`` and add ``first``, the ``order_cols`` of the component's minimum row."""
    if not 0 <= radius <= 62:
        raise ValueError("radius must lie between 0 and 62")

    def compute_fingerprints(batch: pa.RecordBatch) -> Columns:
        return [fingerprints_of(batch["text"], shingle_words)]

    fingerprinted = scratch_table(
        replace_column(texts, "text", compute_fingerprints, "fingerprint bigint")
    )
    sort_key = F.struct(F.col("doc_id").isNull().alias("unnamed"), *order_cols)
    nodes = scratch_table(
        fingerprinted.groupBy("fingerprint").agg(F.min(sort_key).alias("first"))
    )
    roots = find_component_roots(_spanning_links(nodes, radius, tile_size)).toDF(
        "fingerprint", "root"
    )
    nodes_with_root = nodes.join(roots, "fingerprint", "left")
    nodes_with_root = scratch_table(
        nodes_with_root.withColumn("root", F.coalesce("root", "fingerprint"))
    )
    canonical_keys = scratch_table(
        nodes_with_root.groupBy("root").agg(F.min("first").alias("first"))
    )
    # A heavily duplicated fingerprint is a hot key in this join. Adaptive query execution splits the skewed partition.
    return fingerprinted.join(
        nodes_with_root.drop("first").join(canonical_keys, "root"), "fingerprint"
    )


def _spanning_links(nodes: DataFrame, radius: int, tile_size: int) -> DataFrame:
    """Return edges between distinct fingerprints that form the same components as all pairs within ``radius``."""

    def find_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for tile_ids, fingerprints in _whole_tiles(batches):
            pairs = find_close_pairs(
                fingerprints.view(np.uint64),
                np.searchsorted(tile_ids, tile_ids, "right"),
                radius,
            )
            roots = fingerprints[find_local_roots(len(fingerprints), pairs)]
            yield [fingerprints[roots < fingerprints], roots[roots < fingerprints]]

    tiled = (
        _tiles(nodes, radius, tile_size)
        .repartition("tile")
        .sortWithinPartitions("tile", "fingerprint")
    )
    return map_partitions(tiled, find_edges, "node bigint, root bigint")


def _tiles(nodes: DataFrame, radius: int, tile_size: int) -> DataFrame:
    """Assign fingerprints to tiles: one per bucket, or one per pair of salted sub-buckets if the bucket is large."""
    blocks = [
        sum(1 << bit for bit in range(block, 64, radius + 2))
        for block in range(radius + 2)
    ]
    masks = (
        np.array(
            [first | second for first, second in combinations(blocks, 2)], np.uint64
        )
        .view(np.int64)
        .tolist()
    )
    buckets = F.array(
        *(
            F.xxhash64(F.lit(mask), F.col("fingerprint").bitwiseAND(mask))
            for mask in masks
        )
    )
    bucketed = nodes.select("fingerprint", F.explode(buckets).alias("bucket"))
    oversized = (
        bucketed.groupBy("bucket")
        .agg(F.ceil(2 * F.count("*") / tile_size).alias("parts"))
        .filter("parts > 2")
    )
    salt = F.pmod(F.xxhash64("fingerprint"), "parts")
    other_salts = F.array_remove(F.sequence(F.lit(0), F.col("parts") - 1), salt)
    paired = bucketed.join(as_lookup(oversized), "bucket", "left").withColumn(
        "other", F.explode_outer(other_salts)
    )
    tile_id = F.xxhash64("bucket", F.least(salt, "other"), F.greatest(salt, "other"))
    return paired.select(tile_id.alias("tile"), "fingerprint")


def _whole_tiles(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Rebatch rows sorted by tile so that every batch ends on a tile boundary."""
    tile_ids = fingerprints = np.zeros(0, np.int64)
    for batch in filter(len, batches):
        tile_ids = np.append(tile_ids, batch["tile"])
        fingerprints = np.append(fingerprints, batch["fingerprint"])
        last_tile_start = np.searchsorted(tile_ids, tile_ids[-1])
        yield tile_ids[:last_tile_start], fingerprints[:last_tile_start]
        tile_ids = tile_ids[last_tile_start:]
        fingerprints = fingerprints[last_tile_start:]
    yield tile_ids, fingerprints
