"""BPE encoding with chunk-level deduplication across documents, and decoding.

Texts are split into content-defined chunks. Spark finds the duplicate chunks in the corpus, encodes one occurrence
of each and joins the token ids to the others. A chunk boundary can split a token, so the text around each boundary
is re-encoded until it is consistent with both adjacent chunks. The result is identical to encoding the whole text.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabpulse.llm import ragged
from cabpulse.llm.chunking import find_chunk_bounds, hash_chunks
from cabpulse.llm.tables import select_id_and_text
from cabpulse.llm.tasks import Columns, map_slices, replace_column
from cabpulse.llm.tokenizer import WordwiseTokenizer, load_tokenizer, find_word_breaks
from cabpulse.operators.joins import as_lookup
from cabpulse.sources.scratch import scratch_table

CHUNK_BYTES = 1024

_ENCODED_SCHEMA = "doc_id bigint, ids array<int>, shared_chunks bigint"
_DECODED_SCHEMA = "decoded string"


def encode_documents(
    docs_df: DataFrame,
    tokenizer_path: str,
    chunk_bytes: int = CHUNK_BYTES,
    decode: bool = False,
) -> DataFrame:
    """Tokenize each row, returning ``doc_id``, ``ids`` and ``shared_chunks`` (the number of chunks with reused ids).

    If ``decode`` is set, the same Python worker also adds the ``decoded`` column, as in ``decode_documents``.

    ``chunk_bytes`` is the mean chunk size and does not affect the token ids. Null or empty text produces no ids, and
    long text is never truncated. Duplicate rows and null ``doc_id`` values are preserved, other columns are dropped,
    and empty input produces empty output.
    """
    # The join key only routes token ids to a row. The row looks them up by digest, so keys need not be unique.
    texts_df = select_id_and_text(docs_df).withColumn(
        "key", F.xxhash64("doc_id", "text")
    )
    locations_df = scratch_table(_locate_chunks(texts_df, chunk_bytes))
    location = F.struct("key", "start", "size")
    chunk_counts_df = locations_df.groupBy("digest").agg(
        F.count("*").alias("n"), F.min(location).alias("one")
    )
    shared_chunks_df = scratch_table(
        chunk_counts_df.filter("n > 1").select("digest", "one.*")
    )
    chunk_refs_df = locations_df.select("key", "digest").join(
        as_lookup(shared_chunks_df.select("digest")), "digest", "semi"
    )
    chunk_refs_df = scratch_table(chunk_refs_df.distinct())
    # A chunk shared by many documents is a hot key in this join. Adaptive execution splits the skewed partition.
    cached_chunks_df = (
        chunk_refs_df.join(
            _encode_chunks(texts_df, shared_chunks_df, tokenizer_path).hint("merge"),
            "digest",
        )
        .groupBy("key")
        .agg(F.collect_list(F.struct("digest", "ids")).alias("known"))
    )
    # Documents with no shared chunks avoid a shuffle, provided the keys of the others can be broadcast.
    matched_keys_df = as_lookup(chunk_refs_df.select("key").distinct())
    matched_df = texts_df.join(matched_keys_df, "key", "semi").join(
        cached_chunks_df.hint("merge"), "key", "left"
    )
    combined_df = matched_df.unionByName(
        texts_df.join(matched_keys_df, "key", "anti"), allowMissingColumns=True
    ).drop("key")

    def assemble_batch(batch: pa.RecordBatch) -> Columns:
        tokenizer = load_tokenizer(tokenizer_path)
        ids, reused_counts = _assemble_token_ids(
            tokenizer, batch["text"], batch["known"], chunk_bytes
        )
        return [
            batch["doc_id"],
            ids,
            reused_counts,
            *([tokenizer.decode(ids)] if decode else []),
        ]

    return map_slices(
        combined_df,
        assemble_batch,
        f"{_ENCODED_SCHEMA}, {_DECODED_SCHEMA}" if decode else _ENCODED_SCHEMA,
    )


def decode_documents(encoded_df: DataFrame, tokenizer_path: str) -> DataFrame:
    """Replace the ``ids`` column with its ``decoded`` text, keeping special tokens.

    Null and empty arrays decode to an empty string, and null or unknown ids are skipped. Other columns are
    preserved, except that an existing ``decoded`` column is overwritten.
    """

    def decode_batch(batch: pa.RecordBatch) -> Columns:
        return [load_tokenizer(tokenizer_path).decode(batch["ids"])]

    ids = F.coalesce(F.array_compact("ids"), F.array()).cast("array<int>")
    return replace_column(
        encoded_df.drop("decoded").withColumn("ids", ids),
        "ids",
        decode_batch,
        _DECODED_SCHEMA,
    )


def _locate_chunks(texts_df: DataFrame, chunk_bytes: int) -> DataFrame:
    def find_locations(batch: pa.RecordBatch) -> Columns:
        utf8, text_bounds = ragged.from_strings(batch["text"])
        chunk_bounds = find_chunk_bounds(utf8, text_bounds, chunk_bytes)
        doc_idx = ragged.owners(np.searchsorted(chunk_bounds, text_bounds))
        starts = chunk_bounds[:-1] - text_bounds[doc_idx]
        return [
            batch["key"].take(doc_idx),
            hash_chunks(ragged.to_strings(utf8, chunk_bounds)),
            starts,
            np.diff(chunk_bounds),
        ]

    return map_slices(
        texts_df.select("key", "text"),
        find_locations,
        "key bigint, digest binary, start int, size int",
    )


def _encode_chunks(
    texts_df: DataFrame, locations_df: DataFrame, tokenizer_path: str
) -> DataFrame:
    """Return the digest and packed token ids of the chunks at the given locations."""

    def encode_batch(batch: pa.RecordBatch) -> Columns:
        tokenizer = load_tokenizer(tokenizer_path)
        ids, bounds = ragged.from_lists(tokenizer.encode(batch["text"]))
        return [
            hash_chunks(batch["text"]),
            ragged.to_binary(ids.astype(tokenizer.id_type), bounds),
        ]

    chunk = F.substring(
        F.col("text").cast("binary"), F.col("start") + 1, F.col("size")
    ).cast("string")
    chunks_df = texts_df.join(as_lookup(locations_df.drop("digest")), "key").select(
        F.make_valid_utf8(chunk).alias("text")
    )
    return map_slices(chunks_df.distinct(), encode_batch, "digest binary, ids binary")


def _assemble_token_ids(
    tokenizer: WordwiseTokenizer,
    texts: pa.Array,
    cached_chunks: pa.ListArray,
    chunk_bytes: int,
) -> Columns:
    utf8, text_bounds = ragged.from_strings(texts)
    chunk_bounds = find_chunk_bounds(utf8, text_bounds, chunk_bytes)
    chunks = ragged.to_strings(utf8, chunk_bounds)
    cached_digests, packed_ids = cached_chunks.flatten().flatten()
    id_bytes, byte_bounds = ragged.from_strings(packed_ids)
    cached_ids = ragged.to_lists(
        id_bytes.view(tokenizer.id_type).astype(np.int32),
        byte_bounds // tokenizer.id_type.itemsize,
    )
    cache_idx = (
        pc.index_in(hash_chunks(chunks), cached_digests.cast(pa.binary()))
        .fill_null(-1)
        .to_numpy()
    )
    reused_counts = ragged.segment_sums(
        cache_idx >= 0, np.searchsorted(chunk_bounds, text_bounds)
    )
    return [
        repair_chunk_boundaries(
            tokenizer,
            utf8,
            text_bounds,
            chunk_bounds,
            _encode_missing_chunks(tokenizer, chunks, cached_ids, cache_idx),
        ),
        reused_counts,
    ]


def _encode_missing_chunks(
    tokenizer: WordwiseTokenizer,
    chunks: pa.Array,
    cached_ids: pa.ListArray,
    cache_idx: np.ndarray,
) -> pa.ListArray:
    """Return each chunk's token ids from ``cached_ids[cache_idx]``, encoding the chunks whose index is -1."""
    is_missing = cache_idx < 0
    all_ids = pa.concat_arrays(
        [cached_ids, tokenizer.encode(chunks.filter(is_missing))]
    )
    return all_ids.take(
        np.where(is_missing, len(cached_ids) + np.cumsum(is_missing) - 1, cache_idx)
    )


def repair_chunk_boundaries(
    tokenizer: WordwiseTokenizer,
    utf8: np.ndarray,
    text_bounds: np.ndarray,
    chunk_bounds: np.ndarray,
    chunk_ids: pa.ListArray,
) -> pa.ListArray:
    """Reconstruct the token ids of whole texts from their separately encoded chunks.

    Each boundary falls in one word. It is consistent if the word's two halves, encoded separately, match the last
    ids of the left chunk and the first ids of the right; those are then replaced by the ids of the whole word.
    Otherwise (e.g. for a word longer than a chunk), the two chunks are merged and re-encoded. This repeats until
    every boundary is consistent.
    """
    if len(chunk_ids) == 0:
        return ragged.to_lists(np.zeros(0, np.int32), text_bounds)
    word_breaks = find_word_breaks(utf8, text_bounds)
    while True:
        ids, id_bounds = ragged.from_lists(chunk_ids)
        byte_splits = chunk_bounds[1:-1]
        id_splits = id_bounds[1:-1]
        word_start = word_breaks[np.searchsorted(word_breaks, byte_splits, "right") - 1]
        word_end = word_breaks[np.searchsorted(word_breaks, byte_splits)]
        in_bounds = (word_start >= chunk_bounds[:-2]) & (word_end <= chunk_bounds[2:])
        left_ids = tokenizer.encode(
            ragged.substrings(
                utf8, np.where(in_bounds, word_start, byte_splits), byte_splits
            )
        )
        right_ids = tokenizer.encode(
            ragged.substrings(
                utf8, byte_splits, np.where(in_bounds, word_end, byte_splits)
            )
        )
        drop_from = id_splits - left_ids.value_lengths().to_numpy()
        drop_to = id_splits + right_ids.value_lengths().to_numpy()
        is_consistent = (
            in_bounds
            & _matches_at(ids, drop_from, left_ids)
            & _matches_at(ids, id_splits, right_ids)
        )
        if is_consistent.all():
            break
        valid_bound_idx = np.flatnonzero(
            np.concatenate([[True], is_consistent, [True]])
        )
        chunk_bounds = chunk_bounds[valid_bound_idx]
        cache_idx = np.where(np.diff(valid_bound_idx) == 1, valid_bound_idx[:-1], -1)
        chunk_ids = _encode_missing_chunks(
            tokenizer, ragged.to_strings(utf8, chunk_bounds), chunk_ids, cache_idx
        )

    word_ids, word_bounds = ragged.from_lists(
        tokenizer.encode(ragged.substrings(utf8, word_start, word_end))
    )
    # Column 0 is the token range retained from each chunk; column 1 is the range of the boundary word after it.
    starts, ends = np.zeros((2, len(chunk_ids), 2), np.int64)
    starts[1:, 0], ends[:, 0] = drop_to, np.append(drop_from, len(ids))
    starts[:-1, 1], ends[:-1, 1] = (
        len(ids) + word_bounds[:-1],
        len(ids) + word_bounds[1:],
    )
    spliced_ids = np.concatenate([ids, word_ids])[
        ragged.concat_ranges(starts.ravel(), (ends - starts).ravel())
    ]
    return ragged.to_lists(
        spliced_ids,
        ragged.lengths_to_bounds((ends - starts).sum(axis=1))[
            np.searchsorted(chunk_bounds, text_bounds)
        ],
    )


def _matches_at(
    ids: np.ndarray, starts: np.ndarray, expected: pa.ListArray
) -> np.ndarray:
    expected_ids, bounds = ragged.from_lists(expected)
    actual_ids = np.append(ids, -1).take(
        ragged.concat_ranges(starts, np.diff(bounds)), mode="clip"
    )
    return ragged.segment_sums(actual_ids != expected_ids, bounds) == 0
