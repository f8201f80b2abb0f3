"""Count tokens without materializing token ids.

BPE never merges across pre-tokens, so a document's token count is the sum of frequency times piece count over its
distinct pre-tokens. The piece count is computed once per distinct pre-token in the corpus.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabpulse.llm import ragged
from cabpulse.llm.selection import is_frequent
from cabpulse.llm.tables import select_id_and_text
from cabpulse.llm.tasks import Columns, map_slices, replace_column
from cabpulse.llm.tokenizer import load_tokenizer
from cabpulse.llm.words import lookup_positions
from cabpulse.sources.scratch import scratch_table

BROADCAST_PRE_TOKENS = 1_000_000
_BROADCAST_BYTES_EACH = 48
_PARTIAL_COUNTS_SCHEMA = (
    "common bigint, others array<struct<pre_token string, n bigint>>"
)


def count_pre_token_pieces(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Return each distinct ``pre_token`` in the documents with its number of ``occurrences`` and ``pieces``."""

    def count_occurrences(batch: pa.RecordBatch) -> Columns:
        pre_tokens = load_tokenizer(tokenizer_path).pre_tokens(batch["text"])
        return [pre_tokens.distinct, np.bincount(pre_tokens.codes)]

    def count_pieces(batch: pa.RecordBatch) -> Columns:
        return [
            batch["pre_token"],
            load_tokenizer(tokenizer_path).count_pieces(batch["pre_token"]),
        ]

    partial_counts = map_slices(
        select_id_and_text(docs).select("text"),
        count_occurrences,
        "pre_token string, n bigint",
    )
    totals = partial_counts.groupBy("pre_token").agg(F.sum("n").alias("occurrences"))
    return replace_column(
        totals, "pre_token", count_pieces, "pre_token string, pieces int"
    )


def count_tokens(
    docs: DataFrame,
    tokenizer_path: str,
    broadcast_pre_tokens: int = BROADCAST_PRE_TOKENS,
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` (UTF-8) and ``n_tokens`` for every row. A special token counts as one token.

    The join is split by frequency. Up to ``broadcast_pre_tokens`` of the most frequent short pre-tokens are broadcast
    and joined map-side, which keeps the hot keys and most rows out of the shuffle. The rest use a sort-merge join.

    Null and empty texts have 0 tokens, and long texts are not truncated. Duplicate rows and null ids are preserved,
    other columns are dropped, and empty input returns an empty result.
    """
    vocabulary = scratch_table(count_pre_token_pieces(docs, tokenizer_path))
    is_short = F.octet_length("pre_token") <= _BROADCAST_BYTES_EACH
    should_broadcast = is_short & is_frequent(
        vocabulary, "occurrences", broadcast_pre_tokens
    )
    broadcast_vocab = docs.sparkSession.sparkContext.broadcast(
        vocabulary.filter(should_broadcast)
        .select("pre_token", "pieces")
        .toArrow()
        .combine_chunks()
    )

    def join_broadcast_vocab(batch: pa.RecordBatch) -> Columns:
        pre_tokens = load_tokenizer(tokenizer_path).pre_tokens(batch["text"])
        text_idx, codes, counts = pre_tokens.frequencies()
        bounds = np.searchsorted(text_idx, np.arange(len(batch) + 1))
        positions = lookup_positions(
            pre_tokens.distinct, broadcast_vocab.value["pre_token"]
        )[codes]
        pieces = np.append(broadcast_vocab.value["pieces"].to_numpy(), 0)[positions]
        is_rare = positions < 0
        unmatched = pa.StructArray.from_arrays(
            [pre_tokens.distinct.take(codes[is_rare]), counts[is_rare]],
            ["pre_token", "n"],
        )
        return [
            ragged.segment_sums(counts * pieces, bounds),
            ragged.to_lists(unmatched, ragged.lengths_to_bounds(is_rare)[bounds]),
        ]

    texts = select_id_and_text(docs).withColumn(
        "n_bytes", F.octet_length("text").cast("bigint")
    )
    partial_counts = replace_column(
        texts, "text", join_broadcast_vocab, _PARTIAL_COUNTS_SCHEMA
    )
    partial_counts = scratch_table(
        partial_counts.withColumn("row", F.monotonically_increasing_id())
    )
    rare_counts = (
        partial_counts.select("row", F.inline("others"))
        .join(vocabulary.filter(~should_broadcast).hint("merge"), "pre_token")
        .groupBy("row")
        .agg(F.sum(F.col("n") * F.col("pieces")).alias("rare"))
    )
    total = F.col("common") + F.coalesce("rare", F.lit(0))
    return partial_counts.join(rare_counts, "row", "left").select(
        "doc_id", "n_bytes", total.alias("n_tokens")
    )
