"""Leave-one-out scoring of each text against the word trigrams of all other texts, using little scratch space.

Nearly all word trigrams are rare, so one row per trigram would take many times the space of the texts. Instead, the
texts are stored as blocks of encoded words, and for each n-gram order, from trigrams down:

1. Each block range-partitions its sorted keys and counts into buckets, emitting one row per bucket.
2. Each bucket sums the counts and returns the totals in input order, so the keys do not need to be stored.
3. Each n-gram is assigned one owner block. Only the owner counts that n-gram towards the next lower order.

N-grams shared by many blocks have large totals, which would be duplicated for each of those blocks. A bounded number
of these totals is therefore stored once and broadcast, and the blocks receive zeros as placeholders.

A large corpus is shuffled in parts, and each part's shuffle files are deleted before the next part starts.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from contextlib import ExitStack
from dataclasses import dataclass
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabpulse.llm import compact, ragged
from cabpulse.llm.blocks import (
    PART_BYTES,
    READ_BYTES,
    EncodedTexts,
    block_words,
    coded_texts,
    coalesce_partitions,
    union,
)
from cabpulse.llm.kneser_ney import estimate_discounts
from cabpulse.llm.ngrams import ORDER
from cabpulse.llm.tasks import Columns, map_partitions, iter_rows, release_now_and_then
from cabpulse.llm.word_scores import (
    SCORE_NAMES,
    WORD_SCORES_SCHEMA,
    OrderCounts,
    Trigrams,
    hashes,
    language_hashes,
    text_digest,
    unigram_keys,
    compute_word_scores,
)
from cabpulse.llm.words import EncodedWords
from cabpulse.sources.scratch import (
    ReplaceableTable,
    scratch_table,
    short_lived_shuffles,
)

# Bytes of text per bucket. Keeps each bucket under a million keys, regardless of corpus size.
BUCKET_BYTES = 6 << 20
# Maximum number of n-grams per order whose totals are broadcast.
COMMON_NGRAMS = 500_000
# Passes per part, by order. Trigrams need fewer because no totals are stored yet, and unigrams because there are few.
_PASS_FRACTIONS = (3 / 8, 5 / 8, 3 / 8)

_HISTOGRAM_SCHEMA = "tally array<struct<lang: bigint, n: bigint, grams: bigint>>"
_COUNTS_SCHEMA = (
    f"part int, block bigint, bucket bigint, {compact.PACKED_COUNTS_SCHEMA}"
)
# Sentinel part ID for each bucket's summary row, which holds its common n-grams and, for unigrams, its count histogram.
_NO_PART = -1
_SCORES = f"digest binary, lang string, {WORD_SCORES_SCHEMA}"

# Typical value ranges of each key's count fields. A trigram has only its count. A lower-order n-gram has: distinct
# predecessors minus distinct successors; the number of successors with a count of 1, 2 and 3+; and the total excess of
# those counts over 3. Corpus totals end with an extra flag, which is 1 for the block that owns the key.
_TYPICAL_COUNT_RANGES = [
    (range(127),),
    *[(range(-2, 3), range(8), range(3), range(1), range(1))] * (ORDER - 1),
]
_BLOCK_COUNT_PACKERS = [compact.CountPacker(ranges) for ranges in _TYPICAL_COUNT_RANGES]
_CORPUS_COUNT_PACKERS = [
    compact.CountPacker((*ranges, range(2))) for ranges in _TYPICAL_COUNT_RANGES
]


@dataclass(frozen=True)
class _AggregationPass:
    """Settings for one aggregation pass over the n-grams formed by dropping a trigram's first ``start`` words.

    ``share`` is the range of bucket IDs to process, out of ``buckets`` in total. ``common`` is the maximum number of
    totals to broadcast per bucket. ``langs`` holds the sorted hashes of all languages.
    """

    start: int
    share: range
    buckets: int
    common: int
    langs: np.ndarray


@dataclass(frozen=True)
class _CommonNgramCounts:
    """Broadcast totals for the common n-grams of one order, unpacked lazily on first lookup."""

    start: int
    rows: pa.Table

    @cached_property
    def _unpacked(self) -> tuple[np.ndarray, np.ndarray]:
        rows = self.rows.sort_by("bucket")
        return ragged.from_strings(rows["keys"].combine_chunks())[0].view(
            np.int64
        ), _BLOCK_COUNT_PACKERS[self.start].unpack(rows)

    def get(self, keys: np.ndarray) -> np.ndarray:
        sorted_keys, totals = self._unpacked
        return totals.take(np.searchsorted(sorted_keys, keys), axis=1)


def score_leave_one_out(
    texts: DataFrame,
    part_bytes: int = PART_BYTES,
    bucket_bytes: int = BUCKET_BYTES,
    common_grams: int = COMMON_NGRAMS,
) -> DataFrame:
    """Return ``digest``, ``lang`` and the ``WORD_SCORES_SCHEMA`` columns for each distinct text and language.

    ``texts`` has columns ``doc_id``, ``text`` and ``lang``. Every row contributes to the counts, including duplicates.
    The three size parameters do not affect the scores.
    """
    hashed_df = texts.select(text_digest(), "text", "lang")
    with coded_texts(
        hashed_df, lambda rows, _: [rows["digest"]], "digest binary", part_bytes
    ) as encoded:
        return score_encoded_texts(encoded, bucket_bytes, common_grams)


def score_encoded_texts(
    encoded: EncodedTexts,
    bucket_bytes: int = BUCKET_BYTES,
    common_grams: int = COMMON_NGRAMS,
) -> DataFrame:
    """Like ``score_leave_one_out``, for encoded texts whose ``facts`` include ``digest``. Block data is preserved."""
    spark = encoded.parts[0].rows.sparkSession
    total_bytes = encoded.size
    parts = encoded.parts
    langs = np.sort(language_hashes(pa.array(encoded.langs, pa.string())))
    owners_schema = f"{parts[0].rows.drop('spoken', 'tally').schema.toDDL()}, spoken array<binary>, {_HISTOGRAM_SCHEMA}"
    with short_lived_shuffles(spark), ExitStack() as stack:

        def materialize(df: DataFrame, *partition_by: str) -> DataFrame:
            return stack.enter_context(ReplaceableTable.of(df, *partition_by)).rows

        def coalesce_small_files(df: DataFrame) -> DataFrame:
            """Coalesce a part's many small count files, since every task would write a shuffle file per partition."""
            return coalesce_partitions(df, total_bytes / len(parts) / READ_BYTES)

        count_dfs, orders, common = [], [], []
        for start in range(ORDER):
            blocks_df, num_passes = encoded.blocks(), math.ceil(
                len(parts) * _PASS_FRACTIONS[start]
            )
            buckets_per_pass = math.ceil(total_bytes / num_passes / bucket_bytes)
            num_buckets, pass_dfs = num_passes * buckets_per_pass, []
            for offset in range(0, num_buckets, buckets_per_pass):
                agg_pass = _AggregationPass(
                    start,
                    range(offset, offset + buckets_per_pass),
                    num_buckets,
                    common_grams // num_buckets,
                    langs,
                )
                pass_dfs.append(
                    materialize(
                        coalesce_partitions(
                            _aggregate_corpus_counts(blocks_df, agg_pass),
                            total_bytes / num_passes / READ_BYTES,
                        ),
                        "part",
                    )
                )
            summary_df = union(pass_dfs).filter(F.col("part") == _NO_PART)
            count_dfs.append(
                union(pass_dfs).drop("keys", "tally").withColumn("start", F.lit(start))
            )
            common_totals = _CommonNgramCounts(
                start, summary_df.drop("part", "block", "tally").toArrow()
            )
            common.append(spark.sparkContext.broadcast(common_totals))
            stack.callback(common[-1].destroy)
            histogram_dfs = [summary_df]
            if start < ORDER - 1:
                assign_owners, counts_df = partial(
                    _assign_ngram_owners, start
                ), coalesce_small_files(count_dfs[-1])
                histogram_dfs = [
                    table.replace(
                        _map_blocks_with_counts(
                            table, counts_df, part, assign_owners, owners_schema
                        )
                    )
                    for part, table in enumerate(parts)
                ]
            orders.append(
                _compute_language_stats(coalesce_small_files(union(histogram_dfs)))
            )
        score_block, counts_df = partial(
            _score_block, orders, common
        ), coalesce_small_files(union(count_dfs))
        score_dfs = [
            materialize(
                _map_blocks_with_counts(table, counts_df, part, score_block, _SCORES)
            )
            for part, table in enumerate(parts)
        ]
        return scratch_table(union(score_dfs).dropDuplicates(["digest", "lang"]))


def _extract_trigrams(block: pa.RecordBatch | pa.Table) -> Trigrams:
    return Trigrams.of(*block_words(block))


def _count_block_ngrams(block: pa.RecordBatch, agg_pass: _AggregationPass) -> Columns:
    """Return a block's keys and counts, one row per non-empty bucket in the pass. Unigrams include their language."""
    start = agg_pass.start
    bucket_range = agg_pass.share
    edges = [
        (bucket << 64) // agg_pass.buckets - (1 << 63)
        for bucket in (*bucket_range, bucket_range.stop)
    ]
    if start == ORDER - 1:
        keys, counts, lang_idx = _get_unigram_counts(
            block, edges[0], edges[-1] - 1, agg_pass.langs
        )
    else:
        trigrams = _extract_trigrams(block)
        keys, positions, group_bounds = _group_keys_in_range(
            trigrams.keys(start), edges[0], edges[-1] - 1
        )
        counts = (
            _count_bigrams(block, trigrams, positions, group_bounds)
            if start
            else np.diff(group_bounds)[None]
        )
    sizes = np.diff(np.searchsorted(keys, edges[:-1]), append=len(keys))
    non_empty = np.flatnonzero(sizes)
    bounds = ragged.lengths_to_bounds(sizes[non_empty])
    block_ids = block.select(["part", "block"]).take(np.zeros_like(non_empty))
    langs = (
        ragged.to_binary(lang_idx, bounds)
        if start == ORDER - 1
        else pa.nulls(len(non_empty), pa.binary())
    )
    packed = _BLOCK_COUNT_PACKERS[start].pack(counts, bounds) | compact.pack_keys(
        keys, bounds
    )
    return [*block_ids.columns, bucket_range.start + non_empty, *packed.values(), langs]


def _group_keys_in_range(
    keys: np.ndarray, min_key: int, max_key: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted distinct keys in the inclusive range, their positions grouped by key, and the group bounds."""
    positions = np.flatnonzero((keys >= min_key) & (keys <= max_key))
    keys = keys.take(positions)
    order, group_bounds = ragged.group_hashes(keys)
    return keys.take(order.take(group_bounds[:-1])), positions.take(order), group_bounds


def _count_bigrams(
    block: pa.RecordBatch,
    trigrams: Trigrams,
    positions: np.ndarray,
    group_bounds: np.ndarray,
) -> np.ndarray:
    owned_counts = compact.unpack_numbers(block["spoken"][0][0], None)
    has_predecessor = np.append(
        owned_counts > 0, np.zeros(len(trigrams.langs), bool)
    ).take(positions)
    return _aggregate_owned_counts(
        has_predecessor,
        trigrams.following(owned_counts).take(positions),
        ragged.owners(group_bounds),
        len(group_bounds) - 1,
    )


def _aggregate_owned_counts(
    has_predecessor: np.ndarray,
    next_counts: np.ndarray,
    key_idx: np.ndarray,
    num_keys: int,
) -> np.ndarray:
    """Compute the count fields of ``num_keys`` lower-order n-grams from the higher-order n-grams that a block owns.

    For each position, ``key_idx`` identifies the lower-order n-gram, ``has_predecessor`` flags whether an owned n-gram
    ends there, and ``next_counts`` holds the count of the owned n-gram that ends at the next position.
    """
    predecessor_surplus = has_predecessor.view(np.int8) - (next_counts > 0)
    excess = np.maximum(next_counts, 3) - 3
    counts = ragged.group_sums(
        [
            predecessor_surplus,
            next_counts == 1,
            next_counts == 2,
            next_counts > 2,
            excess,
        ],
        key_idx,
        num_keys,
    )
    return counts.astype(compact.select_count_dtype(counts))


def _count_owned_unigrams(
    words: EncodedWords,
    trigrams: Trigrams,
    lang_idx: np.ndarray,
    owned_counts: np.ndarray,
) -> list[np.ndarray]:
    """Precompute non-negative counts for a block's ``unigram_keys``, so that unigram passes need not rescan its texts.

    The counts are preceded by two arrays: each word's language, and the indices of words repeated for another language.
    """
    (codes, word_idx, word_lang), num_langs = words.apart(lang_idx), lang_idx.max() + 1
    key_idx = np.append(
        np.insert(codes, words.bounds[1:], len(word_idx) + lang_idx),
        len(word_idx) + num_langs + lang_idx,
    )
    has_predecessor = np.append(owned_counts > 0, np.zeros(len(lang_idx), bool))
    counts = _aggregate_owned_counts(
        has_predecessor,
        trigrams.following(owned_counts),
        key_idx,
        len(word_idx) + 2 * num_langs,
    )
    return [
        word_lang,
        word_idx[len(words.distinct) :],
        _adjusted_counts(counts),
        *counts[1:],
    ]


def _get_unigram_counts(
    block: pa.RecordBatch, min_key: int, max_key: int, all_langs: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted unigram keys in the range, their counts, and their language indices into ``all_langs``.

    Reads the counts precomputed by ``_count_owned_unigrams``.
    """
    lang_idx, repeated_idx, *counts = (
        compact.unpack_numbers(packed, None) for packed in block["spoken"][0]
    )
    word_hashes = hashes(compact.unpack_distinct_words(block["words"][0].values))
    langs = np.unique(language_hashes(block["langs"][0].values))
    keys, positions, group_bounds = _group_keys_in_range(
        unigram_keys(
            np.append(word_hashes, word_hashes.take(repeated_idx)), lang_idx, langs
        ),
        min_key,
        max_key,
    )
    counts = ragged.group_sums(
        [values.take(positions) for values in counts],
        ragged.owners(group_bounds),
        len(keys),
    )
    counts[0] -= counts[1:4].sum(axis=0)
    langs = np.searchsorted(all_langs, langs).astype(np.min_scalar_type(len(all_langs)))
    return (
        keys,
        counts,
        np.concatenate([langs.take(lang_idx), langs, langs]).take(
            positions.take(group_bounds[:-1])
        ),
    )


def _aggregate_corpus_counts(
    blocks_df: DataFrame, agg_pass: _AggregationPass
) -> DataFrame:
    """Return the corpus totals, followed by an owner flag, for each block's keys in the buckets of this pass.

    For common keys, all blocks except the owner receive zeros.
    """
    start = agg_pass.start

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        return (_count_block_ngrams(block, agg_pass) for block in iter_rows(batches))

    def merge_counts(bucket: pa.Table) -> pa.Table:
        release_now_and_then()
        bucket = bucket.sort_by([("block", "ascending"), ("part", "ascending")])
        keys, bounds = compact.unpack_keys(bucket)
        order, group_bounds = ragged.group_hashes(keys)
        owner_idx = order.take(group_bounds[:-1])
        ranks = ragged.dense_ranks(order, group_bounds)
        totals = ragged.group_sums(
            _BLOCK_COUNT_PACKERS[start].unpack(bucket), ranks, len(owner_idx)
        )
        common_idx = _find_most_shared_keys(np.diff(group_bounds), agg_pass.common)
        common_totals = totals[:, common_idx]
        common_bounds = np.array([0, len(common_idx)])
        summary = {
            "part": pa.array([_NO_PART], pa.int32()),
            "bucket": bucket["bucket"][:1],
        }
        summary |= _BLOCK_COUNT_PACKERS[start].pack(common_totals, common_bounds) | {
            "keys": ragged.to_binary(keys[owner_idx[common_idx]], common_bounds)
        }
        lang_idx = counts = np.zeros(0, np.int64)
        if start == ORDER - 1:
            lang_idx = ragged.from_strings(bucket["langs"].combine_chunks())[0].view(
                np.min_scalar_type(len(agg_pass.langs))
            )
            lang_idx = lang_idx.take(owner_idx)
            counts = _adjusted_counts(totals)
        summary["tally"] = _build_count_histogram(
            agg_pass.langs, lang_idx[counts > 0], counts[counts > 0]
        )
        del keys, order, group_bounds
        totals[:, common_idx] = 0
        totals = totals.astype(compact.select_count_dtype(totals, common_totals))
        output = np.zeros((len(totals) + 1, len(ranks)), totals.dtype)
        totals.take(ranks, axis=1, out=output[:-1], mode="clip")
        if start < ORDER - 1:
            output[:-1, owner_idx[common_idx]], output[-1, owner_idx] = common_totals, 1
        id_columns = {name: bucket[name] for name in ("part", "block", "bucket")}
        block_rows = pa.table(
            id_columns | _CORPUS_COUNT_PACKERS[start].pack(output, bounds)
        )
        return pa.concat_tables(
            [block_rows, pa.table(summary)], promote_options="default"
        )

    partial_counts_df = map_partitions(
        blocks_df.drop("facts", "tally"),
        count_partition,
        f"{_COUNTS_SCHEMA}, {compact.PACKED_KEYS_SCHEMA}, langs binary",
    )
    return partial_counts_df.groupBy("bucket").applyInArrow(
        merge_counts, f"{_COUNTS_SCHEMA}, keys binary, {_HISTOGRAM_SCHEMA}"
    )


def _find_most_shared_keys(blocks_per_key: np.ndarray, limit: int) -> np.ndarray:
    """Return the sorted indices of up to ``limit`` keys shared by the most blocks, with a minimum of three blocks."""
    shared = np.flatnonzero(blocks_per_key > 2)
    return (
        np.sort(shared[np.argpartition(-blocks_per_key[shared], limit)[:limit]])
        if len(shared) > limit
        else shared
    )


def _map_blocks_with_counts(
    blocks: ReplaceableTable,
    counts_df: DataFrame,
    part: int,
    func: Callable[..., pa.Table],
    schema: str,
) -> DataFrame:
    """Cogroup each block of one part with its corpus totals and apply ``func``."""

    def apply_to_block(block: pa.Table, returned: pa.Table) -> pa.Table:
        release_now_and_then()
        return func(block, returned)

    counts_by_block = (
        counts_df.filter(F.col("part") == part).drop("part").groupBy("block")
    )
    cogrouped = (
        blocks.rows.drop("spoken", "tally").groupBy("block").cogroup(counts_by_block)
    )
    return cogrouped.applyInArrow(apply_to_block, schema)


def _unpack_in_key_order(returned: pa.Table, start: int) -> np.ndarray:
    rows = returned.filter(returned["start"].to_numpy() == start).sort_by("bucket")
    return _CORPUS_COUNT_PACKERS[start].unpack(rows)


def _adjusted_counts(counts: np.ndarray) -> np.ndarray:
    """Return raw counts for the highest order, or continuation counts (distinct preceding words) for lower orders."""
    return counts[:4].sum(axis=0, dtype=counts.dtype)


def _build_count_histogram(
    langs: np.ndarray, lang_idx: np.ndarray, counts: np.ndarray
) -> pa.ListArray:
    """Return a single list with the number of n-grams per language and count. ``lang_idx`` indexes into ``langs``."""
    pairs, num_ngrams = ragged.value_counts(
        counts.astype(np.int64) * len(langs) + lang_idx
    )
    counts, lang_idx = np.divmod(pairs, len(langs))
    histogram = pa.StructArray.from_arrays(
        [langs[lang_idx].view(np.int64), counts, num_ngrams], ["lang", "n", "grams"]
    )
    return ragged.to_lists(histogram, [0, len(histogram)])


def _assign_ngram_owners(start: int, block: pa.Table, returned: pa.Table) -> pa.Table:
    """Append the adjusted counts of the n-grams that the block owns (``spoken``) and their histogram (``tally``).

    Each count is recorded at one occurrence of its n-gram. Bigram counts are immediately aggregated by word.
    """
    words, text_langs = block_words(block)
    trigrams = Trigrams.of(words, text_langs)
    totals = _unpack_in_key_order(returned, start)
    order, group_bounds = ragged.group_hashes(trigrams.keys(start))
    counts = _adjusted_counts(totals[:-1]) * totals[-1]
    owned_idx = np.flatnonzero(counts > 0)
    positions = order.take(group_bounds.take(owned_idx))
    counts = counts.take(owned_idx)
    owned_counts = np.zeros(
        trigrams.bounds[-1], np.min_scalar_type(counts.max(initial=0))
    )
    owned_counts[positions] = counts
    langs, lang_idx = np.unique(trigrams.langs, return_inverse=True)
    arrays = (
        _count_owned_unigrams(words, trigrams, lang_idx, owned_counts)
        if start == ORDER - 2
        else [owned_counts]
    )
    block = block.append_column(
        "spoken", pa.array([[*map(compact.from_numbers, arrays)]])
    )
    return block.append_column(
        "tally",
        _build_count_histogram(
            langs, np.repeat(lang_idx, np.diff(trigrams.bounds)).take(positions), counts
        ),
    )


def _compute_language_stats(histograms_df: DataFrame) -> dict[int, list[float]]:
    """Return one order's three discounts, distinct n-gram count, total count and discount mass for each language."""
    n, num_ngrams = F.col("n"), F.col("grams")
    discounts = [estimate_discounts(num_ngrams)[i] for i in range(3)]
    count_of_counts = [
        F.sum(F.when(F.least(n, F.lit(3)) == count, num_ngrams).otherwise(0))
        for count in (1, 2, 3)
    ]
    discount_mass = sum(
        discount * count for discount, count in zip(discounts, count_of_counts)
    )
    stats_df = (
        histograms_df.select(F.inline("tally"))
        .groupBy("lang")
        .agg(*discounts, F.sum(num_ngrams), F.sum(n * num_ngrams), discount_mass)
    )
    return {lang: stats for lang, *stats in stats_df.collect()}


def _score_block(
    orders: list[dict[int, list[float]]],
    common: list[Broadcast[_CommonNgramCounts]],
    block: pa.Table,
    returned: pa.Table,
) -> pa.Table:
    trigrams = _extract_trigrams(block)

    def group_keys(start: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        keys = trigrams.keys(start)
        order, group_bounds = ragged.group_hashes(keys)
        return (
            keys.take(order.take(group_bounds[:-1])),
            ragged.dense_ranks(order, group_bounds),
            trigrams.first_in_text(order, group_bounds),
        )

    distinct_keys, ranks, groups = zip(*map(group_keys, range(ORDER)))

    def lookup_totals(start: int) -> np.ndarray:
        totals = _unpack_in_key_order(returned, start)[:-1]
        common_idx = np.flatnonzero(~totals.any(axis=0))
        common_totals = common[start].value.get(distinct_keys[start].take(common_idx))
        # The broadcast totals are the largest and may need a wider dtype than the others.
        totals = totals.astype(
            np.promote_types(totals.dtype, common_totals.dtype), copy=False
        )
        totals[:, common_idx] = common_totals
        return totals

    def iter_order_counts() -> Iterator[OrderCounts]:
        totals = lookup_totals(0)
        sizes = np.diff(trigrams.bounds)
        for start, stats_by_lang in enumerate(orders):
            stats = np.array(
                [stats_by_lang[lang] for lang in trigrams.langs.view(np.int64).tolist()]
            ).T
            discounts, num_distinct, counts = (
                stats[:3],
                stats[3],
                _adjusted_counts(totals).take(ranks[start][: trigrams.bounds[-1]]),
            )
            if start + 1 < ORDER:
                totals = lookup_totals(start + 1)
                n1, n2, n3_plus, excess = totals[1:].take(
                    ranks[start + 1].take(trigrams.contexts), axis=1
                )
                context_total = n1 + 2 * n2 + 3 * n3_plus + excess
                discount_mass = sum(
                    np.repeat(discount, sizes) * num_ngrams
                    for discount, num_ngrams in zip(discounts, (n1, n2, n3_plus))
                )
            else:
                context_total, discount_mass = np.repeat(stats[4:], sizes, axis=1)
            yield OrderCounts(
                num_distinct, discounts, counts, context_total, discount_mass
            )

    scores = compute_word_scores(
        trigrams, list(groups), iter_order_counts(), leave_out=True
    )
    digests = block["facts"][0].values.field("digest")
    return pa.table(
        [digests, block["langs"][0].values, *scores], ["digest", "lang", *SCORE_NAMES]
    )
