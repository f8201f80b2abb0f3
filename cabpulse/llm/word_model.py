"""A modified Kneser-Ney trigram model over the real words of each language. Its vocabulary grows with the corpus.

A model for other texts keeps an entry with the counts of every n-gram. The most frequent entries are broadcast, and a
join brings the others to the rows that need them. A model for its own texts hands the counts straight back to them, and
keeps only their scores.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabpulse.llm.blocks import EncodedTexts
from cabpulse.llm.kneser_ney import (
    BROADCAST_ENTRIES,
    SortedHashArray,
    estimate_discounts,
)
from cabpulse.llm.leave_one_out import score_leave_one_out, score_encoded_texts
from cabpulse.llm.ngrams import ORDER, language
from cabpulse.llm.selection import is_frequent
from cabpulse.llm.tables import select_id_and_text
from cabpulse.llm.tasks import Columns, map_slices
from cabpulse.llm.word_scores import (
    SCORE_NAMES,
    ROTATION_BITS,
    WORD_SCORES_SCHEMA,
    OrderCounts,
    Trigrams,
    text_digest,
    compute_word_scores,
)
from cabpulse.llm.words import EncodedWords
from cabpulse.operators.joins import as_lookup
from cabpulse.sources.scratch import compute_scratch_table, scratch_table

_COUNT_COLUMNS = ("n", "total", "freed")
_WORD_COLUMNS = [f"word_{place}" for place in range(ORDER)]


def _ngram_key_column(words: list[str]) -> Column:
    """``Trigrams.keys`` for the columns of a table."""

    def extend(key: Column, word: Column) -> Column:
        return (
            F.shiftleft(key, ROTATION_BITS)
            .bitwiseOR(F.shiftrightunsigned(key, 64 - ROTATION_BITS))
            .bitwiseXOR(word)
        )

    return reduce(extend, map(F.col, words or ["lang"]))


@dataclass(frozen=True)
class _NgramCountTable:
    """``counts`` has a column for each key, at its ``position``, after one of NaN for all absent keys."""

    position: SortedHashArray
    counts: np.ndarray

    @classmethod
    def of(cls, keys: pa.Array, *counts: pa.Array) -> _NgramCountTable:
        position = SortedHashArray.of(
            keys.to_numpy(), np.arange(1, len(keys) + 1, dtype=np.int32)
        )
        return cls(
            position,
            np.array([np.append(np.nan, column.to_numpy()) for column in counts]),
        )

    def get(self, keys: np.ndarray) -> np.ndarray:
        return self.counts[:, np.nan_to_num(self.position.get(keys)).astype(np.int64)]


@dataclass(frozen=True)
class BroadcastWordModel:
    """The part of the model that every executor holds.

    ``orders`` has, from the trigrams down and by language, the number of different n-grams and the three discounts.
    """

    frequent: _NgramCountTable
    orders: list[_NgramCountTable]

    def wanted(
        self, words: EncodedWords, langs: pa.Array
    ) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of a text and a key that it needs and this part lacks."""
        grams = Trigrams.of(words, langs)
        texts = np.arange(len(langs))
        owners = [texts]
        keys = [grams.langs.view(np.int64)]
        for start in range(ORDER):
            first = grams.first_places(start)
            needed = np.flatnonzero(first == np.arange(len(first)))
            owners.append(np.append(grams.owners, texts)[needed])
            keys.append(grams.keys(start)[needed])
        owners = np.concatenate(owners)
        keys = np.concatenate(keys)
        lacking = np.isnan(self.frequent.position.get(keys))
        return owners[lacking], keys[lacking]

    def scores(
        self, words: EncodedWords, langs: pa.Array, fetched: pa.ListArray
    ) -> Columns:
        """``WORD_SCORES``, given the rare entries that were ``fetched`` for the texts."""
        grams = Trigrams.of(words, langs)
        rare = _NgramCountTable.of(*fetched.flatten().flatten())

        def counts(keys: np.ndarray) -> np.ndarray:
            return np.fmax(np.fmax(self.frequent.get(keys), rare.get(keys)), 0)

        found = [counts(grams.keys(start)) for start in range(ORDER)]
        orders = []
        contexts = [
            *(shorter[1:, grams.contexts] for shorter in found[1:]),
            counts(grams.langs)[1:, grams.owners],
        ]
        for order, own, context in zip(self.orders, found, contexts):
            figures = np.nan_to_num(order.get(grams.langs))
            orders.append(
                OrderCounts(
                    figures[0], figures[1:], own[0, : len(grams.owners)], *context
                )
            )
        return compute_word_scores(
            grams, [*map(grams.first_places, range(ORDER))], orders, leave_out=False
        )


class WordModel(ABC):
    @abstractmethod
    def scores(self, texts: DataFrame) -> DataFrame:
        """One row of ``digest``, ``lang`` and ``WORD_SCORES`` for each different text, these at least."""

    def add_scores(self, rows: DataFrame, texts: DataFrame) -> DataFrame:
        """Exchange the ``digest`` in rows that were made from these texts for the columns of ``WORD_SCORES``."""
        uncounted = F.raise_error(
            F.lit("a model for_itself scores only the texts that it was counted from")
        )
        scored = rows.join(self.scores(texts), ["digest", "lang"], "left")
        at = rows.columns.index("digest")
        scores = (F.coalesce(name, uncounted).alias(name) for name in SCORE_NAMES)
        return scored.select(*rows.columns[:at], *scores, *rows.columns[at + 1 :])

    def perplexities(self, docs: DataFrame) -> DataFrame:
        """``doc_id``, ``lang`` and the columns of ``WORD_SCORES`` for every row."""
        texts = select_id_and_text(docs, language().alias("lang"))
        return self.add_scores(texts.select("doc_id", "lang", text_digest()), texts)


@dataclass(frozen=True)
class _InSampleModel(WordModel):
    scored: DataFrame

    def scores(self, texts: DataFrame) -> DataFrame:
        return self.scored


@dataclass(frozen=True)
class _OutOfSampleModel(WordModel):
    resident: Broadcast[BroadcastWordModel]
    rare_entries: DataFrame

    def scores(self, texts: DataFrame) -> DataFrame:
        resident = self.resident

        def score(batch: pa.RecordBatch) -> Columns:
            scores = resident.value.scores(
                EncodedWords.of(batch["text"]), batch["lang"], batch["fetched"]
            )
            return [batch["digest"], batch["lang"], *scores]

        rows = self.fetch(texts).select("*", text_digest())
        return map_slices(
            rows, score, f"digest binary, lang string, {WORD_SCORES_SCHEMA}"
        ).dropDuplicates(["digest", "lang"])

    def fetch(self, texts: DataFrame) -> DataFrame:
        """Add ``fetched``, the rare entries that each row of ``doc_id``, ``text`` and ``lang`` needs."""
        resident = self.resident

        def ask(batch: pa.RecordBatch) -> Columns:
            owners, keys = resident.value.wanted(
                EncodedWords.of(batch["text"]), batch["lang"]
            )
            return [batch["row"].take(owners), keys]

        # Rows with the same hash share one list, which has the entries of them all.
        rows = texts.withColumn("row", F.xxhash64("doc_id", "text", "lang"))
        fetched = (
            map_slices(rows, ask, "row bigint, key bigint")
            .join(self.rare_entries, "key")
            .repartition("row")
            .groupBy("row")
            .agg(F.collect_set(F.struct("key", *_COUNT_COLUMNS)).alias("fetched"))
        )
        return rows.join(fetched.hint("merge"), "row", "left").drop("row")


def fit_encoded_texts(coded: EncodedTexts) -> WordModel:
    """The model ``for_itself`` of coded texts whose facts include their ``text_digest``."""
    return _InSampleModel(score_encoded_texts(coded))


def fit_word_model(
    docs: DataFrame,
    for_itself: bool = False,
    broadcast_entries: int = BROADCAST_ENTRIES,
) -> WordModel:
    """Count every trigram of every text under its ``lang``. Scores do not depend on ``broadcast_entries``.

    A model ``for_itself`` is only for the texts it was counted from, and scores each by the counts of all the others.
    The discounts and the size of the vocabulary stay those of the whole corpus.
    """
    texts = select_id_and_text(docs, language().alias("lang"))
    orders = []
    if for_itself:
        return _InSampleModel(score_leave_one_out(texts))

    def count(batch: pa.RecordBatch) -> Columns:
        grams = Trigrams.of(EncodedWords.of(batch["text"]), batch["lang"])
        _, first, n = np.unique(grams.keys(0), return_index=True, return_counts=True)
        return [
            *(
                column[first].view(np.int64)
                for column in (grams.langs[grams.owners], *grams.words)
            ),
            n,
        ]

    def estimate() -> DataFrame:
        schema = ", ".join(f"{name} bigint" for name in ("lang", *_WORD_COLUMNS, "n"))
        partial = map_slices(texts.drop("doc_id"), count, schema)
        level = scratch_table(
            partial.groupBy("lang", *_WORD_COLUMNS).agg(F.sum("n").alias("n"))
        )
        levels = [
            level.withColumns(
                {"seen": F.col("n"), "total": F.lit(0), "freed": F.lit(0.0)}
            )
        ]
        for start in range(ORDER):
            grams = levels[-1].filter("n > 0")
            by_lang = grams.groupBy("lang").agg(
                F.count("*").alias("kinds"), estimate_discounts().alias("discounts")
            )
            by_lang = as_lookup(by_lang)
            summary = by_lang.select(
                "lang", "kinds", *(F.col("discounts")[at] for at in range(3))
            )
            orders.append(_NgramCountTable.of(*summary.toArrow().columns))
            levels.append(
                scratch_table(
                    _lower_order_counts(
                        grams.join(by_lang, "lang"), _WORD_COLUMNS[start:]
                    )
                )
            )
        keyed = (
            rows.select(
                _ngram_key_column(_WORD_COLUMNS[at:]).alias("key"),
                "seen",
                *_COUNT_COLUMNS,
            )
            for at, rows in enumerate(levels)
        )
        return reduce(lambda a, b: a.union(b), keyed)

    entries = compute_scratch_table(docs.sparkSession, estimate)
    frequent = is_frequent(entries, "seen", broadcast_entries)
    head = _NgramCountTable.of(
        *entries.filter(frequent).select("key", *_COUNT_COLUMNS).toArrow().columns
    )
    resident = docs.sparkSession.sparkContext.broadcast(
        BroadcastWordModel(head, orders)
    )
    return _OutOfSampleModel(resident, entries.filter(~frequent).drop("seen"))


def _lower_order_counts(grams: DataFrame, words: list[str]) -> DataFrame:
    """The order below, where an n-gram counts once for each word that it follows. ``seen`` is how often it occurs."""
    discount = F.element_at("discounts", F.least("n", F.lit(3)).cast("int")).alias(
        "freed"
    )
    leading = (F.col(word).alias(name) for word, name in zip(words, words[1:]))
    contexts = grams.select(
        "lang",
        *leading,
        F.col("seen").alias("followed"),
        F.col("n").alias("total"),
        discount,
    )
    both = grams.select("lang", *words[1:], "seen").unionByName(
        contexts, allowMissingColumns=True
    )
    return both.groupBy("lang", *words[1:]).agg(
        F.count("seen").alias("n"),
        F.greatest(F.sum("seen"), F.sum("followed")).alias("seen"),
        *(F.zeroifnull(F.sum(name)).alias(name) for name in ("total", "freed")),
    )
