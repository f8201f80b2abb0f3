"""An interpolated, modified Kneser-Ney trigram model (Chen and Goodman, 1998) of each language's word shapes.

The model is a key-value table of arbitrary size. It stores the discounted probability of every n-gram, and the back-off
weight of every context under the bitwise complement of its key. Tasks look up values in two sorted hash arrays: a
broadcast array of the most frequent entries, and an array of the rare entries fetched for a batch of texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from cabpulse.llm import ragged
from cabpulse.llm.blocks import EncodedTexts, iter_word_slices
from cabpulse.llm.ngrams import (
    LANGUAGE_SHIFT,
    MIN_RELATIVE_FREQUENCY,
    ORDER,
    SYMBOL_BITS,
    NUM_SYMBOLS,
    Vocabulary,
    count_vocabulary,
    language,
    suffix_mask,
)
from cabpulse.llm.selection import is_frequent
from cabpulse.llm.tables import select_id_and_text
from cabpulse.llm.tasks import (
    Columns,
    map_partitions,
    release_now_and_then,
    replace_column,
    text_batch_slices,
)
from cabpulse.llm.words import EncodedWords
from cabpulse.operators.joins import as_lookup
from cabpulse.sources.scratch import compute_scratch_table, scratch_table

BROADCAST_ENTRIES = 2_000_000
PARTIAL_SCORES_SCHEMA = "own_shape_perplexity double, n_grams bigint, log_sum double, pending array<bigint>, wanted array<bigint>"

# Discounts for counts of 1, 2 and 3+, used when an order has too few rare n-grams to estimate them.
_FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)
# Number of words per map-side trigram counting batch, and number of corpus words per aggregation bucket.
_COUNT_BATCH_SIZE = 2_000_000
# Target number of lookup keys per batch of texts, and of keys and model entries per lookup bucket.
_LOOKED_UP_AT_ONCE = 250_000
_SYMBOL_MASK = (1 << LANGUAGE_SHIFT) - 1


def _hash(keys: np.ndarray) -> np.ndarray:
    return keys.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class SortedHashArray:
    """A lookup table sorted by key hash and queried by binary search. The hash is collision-free."""

    hashes: np.ndarray
    values: np.ndarray

    @classmethod
    def of(cls, keys: np.ndarray, values: np.ndarray) -> SortedHashArray:
        hashes, first_idx = np.unique(_hash(keys), return_index=True)
        return cls(hashes, values[first_idx])

    def get(self, keys: np.ndarray) -> np.ndarray:
        """Return the value for each key, or NaN if the key is missing."""
        if not len(self.hashes):
            return np.full(len(keys), np.nan)
        idx, found = self.search(keys)
        return np.where(found, self.values.take(idx), np.nan)

    def search(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each key's index and a mask of the keys found. Indices are only valid where the mask is true."""
        if not len(self.hashes):
            return np.zeros(len(keys), np.int64), np.zeros(len(keys), bool)
        hashes, (shift, offsets) = _hash(keys), self._cells
        prefixes = (hashes >> shift).view(np.int64)
        idx = offsets.take(prefixes).astype(np.int64)
        sizes = offsets[1:].take(prefixes) - idx
        active = np.flatnonzero(sizes > 1)
        sizes = sizes.take(active)
        while len(active):
            half = sizes >> 1
            idx[active] += half * (
                self.hashes.take(idx.take(active) + half) <= hashes.take(active)
            )
            sizes -= half
            remaining = np.flatnonzero(sizes > 1)
            active = active.take(remaining)
            sizes = sizes.take(remaining)
        np.minimum(idx, len(self.hashes) - 1, out=idx)
        return idx, self.hashes.take(idx) == hashes

    @cached_property
    def _cells(self) -> tuple[int, np.ndarray]:
        """The bit shift and offsets of a hash-prefix index, which narrows each search to about one entry."""
        bits = len(self.hashes).bit_length()
        sizes = np.bincount(
            (self.hashes >> 64 - bits).view(np.int64), minlength=1 << bits
        )
        return 64 - bits, ragged.lengths_to_bounds(sizes).astype(
            np.min_scalar_type(len(self.hashes))
        )


def _term_keys(trigrams: np.ndarray) -> Iterator[np.ndarray]:
    """Yield the discounted probability keys and back-off weight keys of each order, starting with unigrams."""
    for order in range(1, ORDER + 1):
        ngram = trigrams & suffix_mask(order)
        yield ngram
        yield ~(ngram & suffix_mask(0) | (ngram & _SYMBOL_MASK) >> SYMBOL_BITS)


def _lookup_terms(table: SortedHashArray, trigrams: np.ndarray) -> np.ndarray:
    return np.array([table.get(keys) for keys in _term_keys(trigrams)], np.float64)


def _interpolate(terms: np.ndarray) -> np.ndarray:
    """Return interpolated log probabilities. Unseen n-grams contribute 0, and unseen contexts back off with weight 1."""
    probability = 1 / NUM_SYMBOLS
    for discounted_prob, back_off in zip(terms[::2], terms[1::2]):
        probability = (
            np.nan_to_num(discounted_prob, nan=0.0)
            + np.nan_to_num(back_off, nan=1.0) * probability
        )
    return np.log(probability)


@dataclass(frozen=True)
class BroadcastModel:
    """The vocabulary and frequent model entries that are broadcast to every executor."""

    vocabulary: Vocabulary
    frequent: SortedHashArray

    def partial_scores(self, words: EncodedWords, langs: pa.Array) -> Columns:
        """Score texts using only the broadcast entries, returning the columns of ``PARTIAL_SCORES_SCHEMA``.

        ``pending`` lists the trigrams that could not be scored, and ``wanted`` lists the other missing keys they need.
        """
        keys, bounds = self.vocabulary.trigrams(words, langs)
        text_idx, sizes, (order, group_bounds) = (
            ragged.owners(bounds),
            np.diff(bounds),
            ragged.group_hashes(_hash(keys)),
        )
        log_probs = self._log_probabilities(
            keys.take(order.take(group_bounds[:-1]))
        ).take(ragged.dense_ranks(order, group_bounds))
        pending = np.flatnonzero(np.isnan(log_probs))
        log_probs[pending] = 0
        symbols = keys & NUM_SYMBOLS - 1
        keys = keys.take(pending)
        # A trigram's other terms are at least as frequent as it is, so a pending trigram's own entry is always missing.
        other_keys = np.delete(np.array(list(_term_keys(keys))), -2, axis=0).T.ravel()
        missing = np.flatnonzero(~self.frequent.search(other_keys)[1])
        pending_bounds = np.searchsorted(pending, bounds)
        return [
            _compute_self_perplexities(text_idx, symbols, sizes),
            sizes,
            np.bincount(text_idx, log_probs, len(sizes)),
            ragged.to_lists(keys, pending_bounds),
            ragged.to_lists(
                other_keys.take(missing),
                np.searchsorted(missing, (2 * ORDER - 1) * pending_bounds),
            ),
        ]

    @cached_property
    def _worked_out(self) -> np.ndarray:
        """A per-worker cache of trigram log probabilities, indexed by position in ``frequent``."""
        return np.full(max(len(self.frequent.hashes), 1), np.nan)

    def _log_probabilities(self, trigrams: np.ndarray) -> np.ndarray:
        """Return each trigram's log probability, cached on first use, or NaN if any of its terms is not broadcast."""
        idx, found = self.frequent.search(trigrams)
        log_probs = self._worked_out.take(idx)
        uncached = np.flatnonzero(found & np.isnan(log_probs))
        terms = _lookup_terms(self.frequent, trigrams.take(uncached))
        log_probs[uncached] = self._worked_out[idx.take(uncached)] = np.where(
            np.isnan(terms).any(axis=0), np.nan, _interpolate(terms)
        )
        log_probs[np.flatnonzero(~found)] = np.nan
        return log_probs

    def pending_log_sums(
        self, pending: pa.ListArray, rare: SortedHashArray
    ) -> np.ndarray:
        """Sum the log probabilities of each text's pending trigrams, looking up missing terms in ``rare``."""
        trigrams, bounds = ragged.from_lists(pending)
        terms = _lookup_terms(self.frequent, trigrams)
        for values, keys in zip(terms, _term_keys(trigrams)):
            missing = np.flatnonzero(np.isnan(values))
            values[missing] = rare.get(keys.take(missing))
        return np.bincount(ragged.owners(bounds), _interpolate(terms), len(pending))


def _compute_self_perplexities(
    text_idx: np.ndarray, symbols: np.ndarray, sizes: np.ndarray
) -> np.ndarray:
    pairs, counts = ragged.value_counts(text_idx << SYMBOL_BITS | symbols)
    probs = counts / sizes[pairs >> SYMBOL_BITS]
    return np.exp(-np.bincount(pairs >> SYMBOL_BITS, probs * np.log(probs), len(sizes)))


@dataclass(frozen=True)
class KneserNeyModel:
    resident: Broadcast[BroadcastModel]
    rare_entries: DataFrame

    def perplexities(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``lang``, ``perplexity`` and ``own_perplexity`` for each training or unseen document.

        ``own_perplexity`` uses the text's own symbol frequencies, so it measures diversity within the text.
        """
        broadcast_model = self.resident

        def compute_partial_scores(batch: pa.RecordBatch) -> Columns:
            return broadcast_model.value.partial_scores(
                EncodedWords.of(batch["text"]), batch["lang"]
            )

        scored_df = self.finish(
            replace_column(
                select_id_and_text(docs, language().alias("lang")),
                "text",
                compute_partial_scores,
                PARTIAL_SCORES_SCHEMA,
            )
        )
        return scored_df.withColumnsRenamed(
            {"shape_perplexity": "perplexity", "own_shape_perplexity": "own_perplexity"}
        )

    def finish(self, partial_df: DataFrame) -> DataFrame:
        """Replace the ``PARTIAL_SCORES_SCHEMA`` columns with ``own_shape_perplexity`` and ``shape_perplexity``.

        The larger the corpus, the more of its trigrams need rare entries. A join would sort and shuffle one row per
        lookup in both directions, so lookups are batched into one key list per batch of texts and bucket of entries.
        """
        broadcast_model = self.resident
        indexed_df = scratch_table(
            partial_df.withColumn("row", F.monotonically_increasing_id())
        )
        pending_df = indexed_df.select("row", "pending", "wanted").filter(
            F.size("pending") > 0
        )
        num_lookups = (
            pending_df.agg(F.sum(F.size("pending") + F.size("wanted"))).first()[0] or 0
        )
        num_batches = 1 + num_lookups // _LOOKED_UP_AT_ONCE
        num_buckets = max(
            num_batches, 1 + self.rare_entries.count() // _LOOKED_UP_AT_ONCE
        )
        by_batch = pending_df.withColumn(
            "batch", F.pmod(F.xxhash64("row"), num_batches)
        ).groupBy("batch")

        def score_pending(texts: pa.Table, fetched: pa.Table) -> pa.Table:
            release_now_and_then()
            values = pc.list_flatten(fetched.sort_by("bucket")["values"]).to_numpy()
            rare = SortedHashArray.of(_get_lookup_keys(texts, num_buckets), values)
            pending = texts["pending"].combine_chunks()
            log_sums = [
                broadcast_model.value.pending_log_sums(pending[batch_slice], rare)
                for batch_slice in text_batch_slices(pending)
            ]
            return pa.table({"row": texts["row"], "rest": np.concatenate(log_sums)})

        fetched = self._fetch(by_batch, num_buckets).groupBy("batch")
        pending_scores_df = by_batch.cogroup(fetched).applyInArrow(
            score_pending, "row bigint, rest double"
        )
        perplexity = F.exp(
            -(F.col("log_sum") + F.coalesce("rest", F.lit(0.0))) / F.col("n_grams")
        )
        scored_df = indexed_df.join(pending_scores_df, "row", "left").withColumn(
            "shape_perplexity", perplexity
        )
        return scored_df.drop("row", "n_grams", "log_sum", "pending", "wanted", "rest")

    def _fetch(self, by_batch: GroupedData, num_buckets: int) -> DataFrame:
        """Fetch the ``values`` for each ``batch`` and ``bucket`` in ``_get_lookup_keys`` order, null if missing."""

        def build_requests(texts: pa.Table) -> pa.Table:
            release_now_and_then()
            keys = _get_lookup_keys(texts, num_buckets)
            bucket_ids, sizes = ragged.value_counts(_hash_to_bucket(keys, num_buckets))
            key_lists = ragged.to_lists(keys, ragged.lengths_to_bounds(sizes))
            return pa.table(
                {
                    "batch": pa.repeat(texts["batch"][0], len(bucket_ids)),
                    "bucket": bucket_ids,
                    "keys": key_lists,
                }
            )

        def lookup_values(requests: pa.Table, entries: pa.Table) -> pa.Table:
            release_now_and_then()
            keys, bounds = ragged.from_lists(requests["keys"].combine_chunks())
            values = (
                entries["value"]
                .combine_chunks()
                .take(pc.index_in(keys, entries["key"]))
            )
            return requests.drop_columns("keys").append_column(
                "values", ragged.to_lists(values, bounds)
            )

        requests = by_batch.applyInArrow(
            build_requests, "batch bigint, bucket bigint, keys array<bigint>"
        ).groupBy("bucket")
        entries = self.rare_entries.withColumn(
            "bucket", _hash_to_bucket(F.col("key"), num_buckets)
        ).groupBy("bucket")
        return requests.cogroup(entries).applyInArrow(
            lookup_values, "batch bigint, bucket bigint, values array<float>"
        )


def _hash_to_bucket(keys: np.ndarray | Column, num_buckets: int) -> np.ndarray | Column:
    """Bucket keys with an overflow-safe multiplicative hash that matches in NumPy and Spark, even for negative keys."""
    prime, multiplier = 2**31 - 1, 742_938_285
    return (keys % prime + prime) * multiplier % prime % num_buckets


def _get_lookup_keys(texts: pa.Table, num_buckets: int) -> np.ndarray:
    """Return a batch's deduplicated ``pending`` and ``wanted`` keys, sorted by bucket and then by key."""
    keys = np.sort(
        np.concatenate(
            [pc.list_flatten(texts[name]).to_numpy() for name in ("pending", "wanted")]
        )
    )
    keys = keys[np.append(True, keys[1:] != keys[:-1])]
    return keys.take(
        np.argsort(
            _hash_to_bucket(keys, num_buckets).astype(np.min_scalar_type(num_buckets)),
            kind="stable",
        )
    )


def fit_kneser_ney(
    docs: DataFrame | EncodedTexts,
    for_itself: bool = False,
    min_share: float = MIN_RELATIVE_FREQUENCY,
    broadcast_entries: int = BROADCAST_ENTRIES,
) -> KneserNeyModel:
    """Fit the model on all trigrams in ``docs``, per ``lang``. Scores do not depend on ``broadcast_entries``.

    Set ``for_itself`` when the model will score its own training data. Singleton trigrams are then fully discounted,
    so that they cannot improve the score of the text they came from.
    """
    if isinstance(docs, EncodedTexts):
        texts = docs.blocks().select("words", "langs")
    else:
        texts = select_id_and_text(docs, language().alias("lang")).drop("doc_id")
    sc = texts.sparkSession.sparkContext
    vocabulary = sc.broadcast(count_vocabulary(texts, min_share))
    trigrams_df = _count_trigrams(texts, vocabulary)
    entries_df = compute_scratch_table(
        texts.sparkSession,
        lambda: _estimate_model(scratch_table(trigrams_df), for_itself),
    )
    should_broadcast = is_frequent(entries_df, "seen", broadcast_entries)
    frequent = entries_df.filter(should_broadcast).select("key", "value").toArrow()
    broadcast_model = BroadcastModel(
        vocabulary.value,
        SortedHashArray.of(frequent["key"].to_numpy(), frequent["value"].to_numpy()),
    )
    vocabulary.destroy()
    # Drop fully discounted n-grams, since they score the same as missing ones.
    rare_df = entries_df.filter(
        ~should_broadcast & ((F.col("key") < 0) | (F.col("value") != 0))
    )
    return KneserNeyModel(sc.broadcast(broadcast_model), rare_df.select("key", "value"))


def _count_trigrams(texts: DataFrame, vocabulary: Broadcast[Vocabulary]) -> DataFrame:
    """Return each trigram's ``key`` and ``seen`` count. Keys are shuffled in per-bucket lists instead of row by row."""
    num_buckets = 1 + vocabulary.value.corpus_words // _COUNT_BATCH_SIZE

    def count_by_bucket(trigrams: list[np.ndarray]) -> Columns:
        keys, counts = ragged.value_counts(np.concatenate(trigrams))
        key_buckets = ((_hash(keys) >> 32) % num_buckets).astype(
            np.min_scalar_type(num_buckets)
        )
        order, (bucket_ids, sizes) = np.argsort(
            key_buckets, kind="stable"
        ), ragged.value_counts(key_buckets)
        return [
            bucket_ids,
            *(
                ragged.to_binary(column.take(order), ragged.lengths_to_bounds(sizes))
                for column in (keys, counts)
            ),
        ]

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        buffer = []
        for words, langs in iter_word_slices(batches):
            buffer.append(vocabulary.value.trigrams(words, langs)[0])
            if sum(map(len, buffer)) >= _COUNT_BATCH_SIZE:
                yield count_by_bucket(buffer)
                buffer = []
        if buffer:
            yield count_by_bucket(buffer)

    def merge_counts(bucket: pa.Table) -> pa.Table:
        release_now_and_then()
        keys, counts = (
            ragged.from_strings(bucket[name].combine_chunks())[0].view(np.int64)
            for name in ("keys", "n")
        )
        order, group_bounds = ragged.group_hashes(_hash(keys))
        return pa.table(
            {
                "key": keys.take(order.take(group_bounds[:-1])),
                "seen": ragged.segment_sums(counts.take(order), group_bounds),
            }
        )

    partial_counts_df = map_partitions(
        texts, count_partition, "bucket bigint, keys binary, n binary"
    )
    return partial_counts_df.groupBy("bucket").applyInArrow(
        merge_counts, "key bigint, seen bigint"
    )


def _estimate_model(trigrams_df: DataFrame, for_itself: bool) -> DataFrame:
    """Estimate the model's ``key`` and ``value`` entries from trigram counts. ``seen`` is an entry's corpus frequency."""
    key = F.col("key")
    ngrams_df = order_df = trigrams_df.select(
        "key", "seen", F.col("seen").alias("n"), F.lit(ORDER).alias("order")
    )
    for order in range(ORDER - 1, 0, -1):
        # Lower orders use continuation counts: the number of distinct words that precede the n-gram.
        by_suffix = order_df.groupBy(key.bitwiseAND(suffix_mask(order)).alias("key"))
        order_df = scratch_table(
            by_suffix.agg(F.sum("seen").alias("seen"), F.count("*").alias("n"))
        )
        ngrams_df = ngrams_df.unionByName(order_df.withColumn("order", F.lit(order)))
    lang = key.bitwiseAND(suffix_mask(0))
    context = F.bitwise_not(
        lang.bitwiseOR(F.shiftright(key.bitwiseAND(_SYMBOL_MASK), SYMBOL_BITS))
    )
    ngrams_df = ngrams_df.withColumns({"lang": lang, "context": context})
    discounts_df = as_lookup(
        ngrams_df.groupBy("lang", "order").agg(estimate_discounts().alias("discounts"))
    )
    discount = F.element_at("discounts", F.least("n", F.lit(3)).cast("int"))
    discount = F.when(
        F.lit(for_itself) & (F.col("order") == ORDER) & (F.col("n") == 1), 1.0
    ).otherwise(discount)
    ngrams_df = ngrams_df.join(discounts_df, ["lang", "order"]).select(
        "key", "context", "seen", "n", discount.alias("discount")
    )
    contexts_df = scratch_table(
        ngrams_df.groupBy("context").agg(
            F.sum("seen").alias("seen"),
            F.sum("n").alias("total"),
            (F.sum("discount") / F.sum("n")).alias("value"),
        )
    )
    discounted_prob = ((F.col("n") - F.col("discount")) / F.col("total")).alias("value")
    probs_df = ngrams_df.join(
        as_lookup(contexts_df.select("context", "total")), "context"
    ).select("key", "seen", discounted_prob)
    entries_df = probs_df.unionByName(
        contexts_df.select(F.col("context").alias("key"), "seen", "value")
    )
    return entries_df.withColumn("value", F.col("value").cast("float"))


def estimate_discounts(ngrams_per_row: Column | int = 1) -> Column:
    """Estimate an order's three discounts from the number of its n-grams with counts of 1, 2, 3 and 4.

    Each input row is weighted by ``ngrams_per_row``.
    """
    count_of_counts = {
        count: F.sum(F.when(F.col("n") == count, ngrams_per_row).otherwise(0))
        for count in (1, 2, 3, 4)
    }
    ratio = F.try_divide(
        count_of_counts[1], count_of_counts[1] + 2 * count_of_counts[2]
    )
    estimates = F.array(
        *(
            n
            - (n + 1) * ratio * F.try_divide(count_of_counts[n + 1], count_of_counts[n])
            for n in (1, 2, 3)
        )
    )
    is_valid = F.forall(
        estimates, lambda discount: F.coalesce(discount > 0, F.lit(False))
    )
    return F.when(is_valid, estimates).otherwise(F.lit(list(_FALLBACK_DISCOUNTS)))
