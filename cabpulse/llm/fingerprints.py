"""Document fingerprints: bottom-k sketches of a text's word shingles, using only Spark SQL functions.

A sketch is a sorted array of distinct 63-bit hashes. It is a uniform sample of the text's shingles, and the sketch
of a union is the k smallest hashes of the parts' sketches. Estimates are exact for sets of fewer than k shingles;
beyond that, their error is about 1/sqrt(k). Sketches can be compared and merged only if they have the same k.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SKETCH_SIZE = 128
SHINGLE_WORDS = 5
_HASH_RANGE = float(1 << 63)


def _bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``func``. Spark would otherwise recompute it for every array element."""
    return F.transform(F.array(value), func)[0]


def _bottom_k(hashes: Column, k: int) -> Column:
    return F.slice(F.sort_array(F.array_distinct(hashes)), 1, k)


def compute_sketch(
    text: Column, k: int = SKETCH_SIZE, shingle_words: int = SHINGLE_WORDS
) -> Column:
    """Compute the sketch of a full text. Text shorter than a shingle yields one shingle; null or blank yields none."""

    def hash_shingles(words: Column) -> Column:
        def hash_shingle_at(start: Column) -> Column:
            return F.shiftrightunsigned(
                F.xxhash64(*(F.get(words, start + n) for n in range(shingle_words))), 1
            )

        hashes = F.transform(
            F.sequence(F.lit(0), F.greatest(F.size(words) - shingle_words, F.lit(0))),
            hash_shingle_at,
        )
        return F.when(F.size(words) > 0, hashes).otherwise(
            F.array().cast("array<bigint>")
        )

    return _bottom_k(
        _bind_once(F.regexp_extract_all(text, F.lit(r"\S+"), 0), hash_shingles), k
    )


def merge(left: Column, right: Column, k: int = SKETCH_SIZE) -> Column:
    """Merge two sketches into the sketch of the union of their shingle sets."""
    return _bottom_k(F.concat(left, right), k)


def estimate_jaccard(left: Column, right: Column, k: int = SKETCH_SIZE) -> Column:
    """Estimate Jaccard similarity as the fraction of the union's sketch found in both inputs (1 if both are empty)."""
    intersection = F.array_intersect(left, right)
    union = merge(left, right, k)
    similarity = _bind_once(
        union,
        lambda sample: F.try_divide(
            F.size(F.array_intersect(sample, intersection)), F.size(sample)
        ),
    )
    return F.coalesce(similarity, F.lit(1.0))


def estimate_containment(
    query: Column, reference: Column, k: int = SKETCH_SIZE
) -> Column:
    """Estimate the fraction of ``query`` shingles that also occur in ``reference`` (1 if ``query`` is empty).

    If the reference sketch is full, only hashes up to its maximum can be tested for membership. The result is null
    when no query hash qualifies, which happens when the query set is much smaller than the reference set.
    """
    containment = _bind_once(
        F.coalesce(F.get(reference, k - 1), F.lit((1 << 63) - 1)),
        lambda max_hash: F.try_divide(
            F.size(F.array_intersect(query, reference)),
            F.size(F.filter(query, lambda h: h <= max_hash)),
        ),
    )
    return F.when(F.size(query) == 0, 1.0).otherwise(containment)


def distinct_shingles(hashes: Column, k: int = SKETCH_SIZE) -> Column:
    """Estimate the distinct shingle count as k - 1 divided by the fraction of the hash space below the k-th hash."""
    return F.coalesce(
        (k - 1) * _HASH_RANGE / (F.get(hashes, k - 1) + 1.0),
        F.size(hashes).cast("double"),
    )


def sketch_to_hex(hashes: Column) -> Column:
    """Encode a sketch as a string of 16 lowercase hexadecimal digits per hash."""
    return F.lower(
        F.array_join(F.transform(hashes, lambda h: F.lpad(F.hex(h), 16, "0")), "")
    )


def sketch_from_hex(hex_str: Column) -> Column:
    return F.transform(
        F.regexp_extract_all(hex_str, F.lit(".{16}"), 0),
        lambda h: F.conv(h, 16, 10).cast("bigint"),
    )


def sketch_documents(
    docs: DataFrame, k: int = SKETCH_SIZE, shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """Return ``doc_id``, ``sketch`` and ``distinct_shingles`` for every row, without a shuffle.

    Null and blank texts get an empty sketch, and long texts are not truncated. Duplicate rows and null ids are
    preserved, other columns are dropped, and empty input produces empty output.
    """
    sketches_df = docs.select(
        "doc_id", compute_sketch(F.col("text"), k, shingle_words).alias("sketch")
    )
    return sketches_df.withColumn(
        "distinct_shingles", distinct_shingles(F.col("sketch"), k)
    )


def compare_columns(
    df: DataFrame,
    base_col: str,
    other_cols: Sequence[str],
    k: int = SKETCH_SIZE,
    shingle_words: int = SHINGLE_WORDS,
) -> DataFrame:
    """Compare ``base_col`` with ``other_cols`` in each row, for example a page with its earlier versions.

    The columns hold text or precomputed sketches, and null is treated as empty. Each is replaced by a struct of its
    hex ``fingerprint`` and ``distinct_shingles``. The structs for ``other_cols`` also include ``resemblance``
    (Jaccard similarity to ``base_col``) and ``containment`` (the fraction of ``base_col`` found in that column).
    All rows and remaining columns are preserved.
    """

    def to_sketch(name: str) -> Column:
        is_text = dict(df.dtypes)[name] == "string"
        return (
            compute_sketch(F.col(name), k, shingle_words)
            if is_text
            else F.coalesce(name, F.array())
        )

    def build_summary(name: str) -> Column:
        hashes = sketches_df[name]
        fields = {
            "fingerprint": sketch_to_hex(hashes),
            "distinct_shingles": distinct_shingles(hashes, k),
        }
        if name != base_col:
            fields["resemblance"] = estimate_jaccard(sketches_df[base_col], hashes, k)
            fields["containment"] = estimate_containment(
                sketches_df[base_col], hashes, k
            )
        return F.struct(*(value.alias(field) for field, value in fields.items()))

    sketches_df = df.withColumns(
        {name: to_sketch(name) for name in (base_col, *other_cols)}
    )
    return sketches_df.withColumns(
        {name: build_summary(name) for name in (base_col, *other_cols)}
    )


def merge_sketches(
    sketches_df: DataFrame, keys: Sequence[str], k: int = SKETCH_SIZE
) -> DataFrame:
    """Merge partial sketches into one ``sketch`` per group, such as a book's chapters or a source's documents.

    The result equals the sketch of the full text if consecutive parts overlap by one word less than a shingle. Null
    keys form their own group. Each task emits at most k hashes per group, so groups can be arbitrarily large.
    """
    hashes_df = sketches_df.select(
        F.struct(*keys).alias("group"), F.explode_outer("sketch").alias("hash")
    ).distinct()
    rank = F.row_number().over(
        Window.partitionBy("group").orderBy(F.asc_nulls_last("hash"))
    )
    bottom_k_df = hashes_df.withColumn("rank", rank).filter(F.col("rank") <= k)
    return (
        bottom_k_df.groupBy("group")
        .agg(F.sort_array(F.collect_list("hash")).alias("sketch"))
        .select("group.*", "sketch")
    )
