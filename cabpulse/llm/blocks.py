"""Store a corpus as blocks of encoded words so that multi-pass models tokenize each text only once."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cabpulse.llm import compact, ragged
from cabpulse.llm.tasks import (
    Columns,
    map_partitions,
    iter_rows,
    release_now_and_then,
    iter_slices,
)
from cabpulse.llm.words import EncodedWords
from cabpulse.sources.scratch import ReplaceableTable

# Target bytes of source text per part.
PART_BYTES = 96 << 20
# Target bytes of source text per task when writing and reading blocks.
WRITE_BYTES, READ_BYTES = 32 << 20, 128 << 20

# With this many parts, a shuffle is small relative to the stored blocks. More parts would only add scans.
_MAX_PARTS = 8

MetadataFunction = Callable[[pa.RecordBatch, EncodedWords], Columns]


@dataclass(frozen=True)
class EncodedTexts:
    """An encoded corpus of ``size`` bytes of text in the languages ``langs``.

    Each table in ``parts`` has one row per ``block``, with its ``words`` and arrays of per-text ``langs`` and
    metadata (``facts``).
    """

    parts: list[ReplaceableTable]
    size: int
    langs: list[str]

    def blocks(self) -> DataFrame:
        """Union the current rows of all parts, adding a ``part`` index column."""
        part_dfs = [
            table.rows.withColumn("part", F.lit(part))
            for part, table in enumerate(self.parts)
        ]
        return coalesce_partitions(union(part_dfs), self.size / READ_BYTES)


@contextmanager
def coded_texts(
    texts: DataFrame, facts: MetadataFunction, schema: str, part_bytes: int = PART_BYTES
) -> Iterator[EncodedTexts]:
    """Materialize the encoded words and ``lang`` of every ``text`` for the duration of a ``with`` block.

    ``facts`` takes a slice of rows and its words and returns the additional columns to store, matching ``schema``.
    """
    bytes_by_lang = dict(
        texts.groupBy("lang").agg(F.sum(F.octet_length("text") + 1)).collect()
    )
    total_bytes = sum(bytes_by_lang.values()) or 1
    num_parts = min(_MAX_PARTS, math.ceil(total_bytes / part_bytes))
    blocks_df = _blocks(
        coalesce_partitions(texts, total_bytes / WRITE_BYTES), facts, schema, num_parts
    )
    with ReplaceableTable.of(blocks_df, "part") as blocks_table, ExitStack() as stack:
        parts = [
            stack.enter_context(blocks_table.split_off("part", part))
            for part in range(num_parts)
        ]
        yield EncodedTexts(parts, total_bytes, list(bytes_by_lang))


def iter_word_slices(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[EncodedWords, pa.Array]]:
    """Yield the words and languages of each block, or of each slice for raw ``text`` and ``lang`` rows."""
    for batch in batches:
        if "text" in batch.schema.names:
            yield from (
                (EncodedWords.of(texts["text"]), texts["lang"])
                for texts in iter_slices([batch])
            )
        else:
            yield from map(block_words, iter_rows([batch]))


def block_words(block: pa.RecordBatch | pa.Table) -> tuple[EncodedWords, pa.Array]:
    return compact.unpack_words(block["words"][0].values), block["langs"][0].values


def union(dfs: list[DataFrame]) -> DataFrame:
    return reduce(lambda acc, df: acc.unionByName(df), dfs)


def coalesce_partitions(df: DataFrame, target_partitions: float) -> DataFrame:
    """Coalesce to ``target_partitions``, rounded up to a multiple of the core count."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return df.coalesce(num_cores * math.ceil(target_partitions / num_cores))


def _blocks(
    texts: DataFrame, facts: MetadataFunction, schema: str, num_parts: int
) -> DataFrame:
    """Encode each slice of texts as one row. Each task assigns its slices to parts round-robin."""
    metadata_schema = StructType.fromDDL(schema).toNullable()
    arrow_schema = to_arrow_schema(metadata_schema)

    def encode_batch(batch: pa.RecordBatch) -> Columns:
        words = EncodedWords.of(batch["text"])
        metadata = pa.RecordBatch.from_arrays(
            list(facts(batch, words)), schema=arrow_schema
        ).to_struct_array()
        columns = (metadata, batch["lang"], compact.pack_words(words))
        return [ragged.to_lists(column, [0, len(column)]) for column in columns]

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        return map(encode_batch, iter_slices(batches, release=release_now_and_then))

    block_schema = f"facts array<{metadata_schema.simpleString()}>, langs array<string>, words array<binary>"
    blocks_df = map_partitions(texts, encode_partition, block_schema).withColumn(
        "block", F.monotonically_increasing_id()
    )
    round_robin_idx = F.spark_partition_id() + F.col("block").bitwiseAND(0xFFFFFFFF)
    return blocks_df.withColumn("part", (round_robin_idx % num_parts).cast("int"))
