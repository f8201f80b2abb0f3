"""Row selection without a full sort or shuffle: frequency filters, bounded samples and filtering by key."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabpulse.operators.joins import as_lookup


def is_frequent(df: DataFrame, count_col: str, limit: int) -> Column:
    """Return a predicate matching at most ``limit`` of the most frequent rows. ``count_col`` must be positive."""
    log_bucket = F.floor(4 * F.log2(count_col))
    cumulative_rows = 0
    for bucket, row_count in sorted(
        df.groupBy(log_bucket).count().collect(), reverse=True
    ):
        cumulative_rows += row_count
        if cumulative_rows > limit:
            return log_bucket > bucket
    return F.lit(True)


def bounded_sample(df: DataFrame, key: str, limit: int) -> DataFrame:
    """Sample at most ``limit`` rows by lowest hash of ``key``. The result is independent of partitioning."""
    key_hash = F.pmod(F.xxhash64(key), F.lit(1 << 53))
    sample_fraction = min(1.0, 2 * limit / max(df.count(), 1))
    return (
        df.filter(key_hash < int(sample_fraction * (1 << 53)))
        .orderBy(key_hash, *df.columns)
        .limit(limit)
    )


def filter_by_row_keys(
    docs: DataFrame, content_hash: Column, row_keys: DataFrame, how: str
) -> DataFrame:
    """Filter documents with a ``semi`` or ``anti`` join on ``doc_id`` and ``content``, a hash of the row.

    The hash distinguishes rows with duplicate or null ids. The texts are not shuffled as long as ``row_keys`` is small.
    """
    keys = as_lookup(
        row_keys.select(
            F.col("doc_id").alias("listed_id"), F.col("content").alias("listed_content")
        )
    )
    return docs.join(
        keys,
        F.col("doc_id").eqNullSafe(keys["listed_id"])
        & (content_hash == keys["listed_content"]),
        how,
    )
