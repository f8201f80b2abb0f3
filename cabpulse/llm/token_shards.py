"""Training shards: documents packed into token id matrices that a data loader can memory-map.

Each shard consists of two NumPy files in ``shards/``:

- ``NAME.ids.npy``: one row of ``capacity`` ids per sequence, 16 bits wide if the vocabulary allows;
- ``NAME.segments.npz``: ``position_ids`` of the same shape, which restart at 0 for each segment; ``cu_seqlens``,
  the cumulative segment lengths of the flattened matrix, where each row's padding is a separate segment;
  and ``row_lengths``, the number of ids in each row excluding padding.

The Parquet table ``index/`` records the location of every document piece. Spark commits it last, and only the shards
it references belong to the output, so orphan files from a lost executor are harmless.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from urllib.parse import urlparse

import numpy as np
import pyarrow as pa
import xxhash
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame

from cabpulse.llm.binning import best_fit_decreasing
from cabpulse.llm.pieces import PIECE_KEYS_SCHEMA, SEQUENCE_TOKENS, split_into_pieces
from cabpulse.llm.tables import select_id_and_text
from cabpulse.llm.tasks import Columns, map_partitions, iter_slices
from cabpulse.llm.tokenizer import load_tokenizer
from cabpulse.sources.folders import Folder

SHARD_TOKENS = 8_000_000


def write_token_shards(
    docs: DataFrame,
    tokenizer_path: str,
    output_path: str,
    capacity: int = SEQUENCE_TOKENS,
    end_id: int = 0,
    pad_id: int = 0,
    shard_tokens: int = SHARD_TOKENS,
) -> DataFrame:
    """Tokenize, pack and write documents to a shared folder without a shuffle, and return the index.

    Each task packs about ``shard_tokens`` ids at a time using best-fit-decreasing. The index has ``doc_id``, ``piece``,
    ``start`` and ``length`` as in ``tokenize_into_pieces``, plus the piece's ``shard``, ``row`` and ``offset``.

    A null or empty text becomes a segment containing only ``end_id``, and a long text is split into full rows plus a
    remainder. Duplicate rows and null ids are preserved; pieces of equal length are packed in input order. Other
    columns are ignored. Empty input produces an empty index and no shards. If the folder already has a complete
    index, it is left unchanged.
    """
    folder = Folder(docs.sparkSession, output_path)
    shards_uri = (folder / "shards").ensure().uri

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        id_type = load_tokenizer(tokenizer_path).id_type
        if not 0 <= min(end_id, pad_id) <= max(end_id, pad_id) <= np.iinfo(id_type).max:
            raise ValueError(f"end_id and pad_id must fit {id_type.name}")
        pieces = (
            split_into_pieces(batch, tokenizer_path, capacity, end_id)
            for batch in iter_slices(batches)
        )
        for shard_idx, table in enumerate(_batch_pieces(pieces, shard_tokens)):
            lengths = table["length"].to_numpy()
            rows, offsets = best_fit_decreasing(lengths, capacity)
            ids = np.full((rows.max() + 1, capacity), pad_id, id_type)
            for piece, row, offset, length in zip(table["ids"], rows, offsets, lengths):
                ids[row, offset : offset + length] = np.frombuffer(
                    piece.as_buffer(), "<u4"
                )
            prefix = f"{TaskContext.get().partitionId():06d}-{shard_idx:04d}"
            name = _write_shard(
                shards_uri,
                prefix,
                ids,
                _build_segment_arrays(rows, offsets, lengths, capacity),
            )
            key_columns = [
                column.combine_chunks() for column in table.drop_columns("ids").columns
            ]
            yield [*key_columns, pa.repeat(name, len(table)), rows, offsets]

    index = map_partitions(
        select_id_and_text(docs),
        write_partition,
        f"{PIECE_KEYS_SCHEMA}, shard string, row bigint, offset bigint",
    )
    return (folder / "index").store(index)


def read_shard(output_path: str, name: str) -> dict[str, np.ndarray]:
    """Read the arrays of one shard: ``ids``, ``position_ids``, ``cu_seqlens`` and ``row_lengths``."""
    fs, path = _resolve_filesystem(f"{output_path}/shards/{name}")
    with fs.open_input_file(f"{path}.ids.npy") as ids_file, fs.open_input_file(
        f"{path}.segments.npz"
    ) as segments_file:
        return {"ids": np.load(ids_file), **np.load(segments_file)}


def _batch_pieces(
    pieces: Iterable[pa.RecordBatch], target_tokens: int
) -> Iterator[pa.Table]:
    buffer, token_count = [], 0
    for batch in pieces:
        buffer.append(batch)
        token_count += batch["length"].sum().as_py()
        if token_count >= target_tokens:
            yield pa.Table.from_batches(buffer)
            buffer, token_count = [], 0
    if buffer:
        yield pa.Table.from_batches(buffer)


def _build_segment_arrays(
    rows: np.ndarray, offsets: np.ndarray, lengths: np.ndarray, capacity: int
) -> dict[str, np.ndarray]:
    row_lengths = np.bincount(rows, lengths).astype(np.int32)
    bounds = np.union1d(
        rows * capacity + offsets + lengths, np.arange(len(row_lengths) + 1) * capacity
    )
    position_range = np.arange(capacity, dtype=np.min_scalar_type(capacity))
    position_ids = np.concatenate(
        [position_range[:length] for length in np.diff(bounds)]
    ).reshape(-1, capacity)
    return {
        "position_ids": position_ids,
        "cu_seqlens": bounds.astype(np.int32),
        "row_lengths": row_lengths,
    }


def _write_shard(
    folder: str, prefix: str, ids: np.ndarray, segments: dict[str, np.ndarray]
) -> str:
    """Write a shard and return its name, which includes a content hash so that task retries are idempotent."""
    content_hash = xxhash.xxh3_64(ids)
    content_hash.update(segments["cu_seqlens"])
    name = f"{prefix}-{content_hash.hexdigest()}"
    with _open_staged_file(folder, f"{name}.ids.npy") as file:
        np.save(file, ids)
    with _open_staged_file(folder, f"{name}.segments.npz") as file:
        np.savez_compressed(file, **segments)
    return name


@contextmanager
def _open_staged_file(folder: str, name: str) -> Iterator[pa.NativeFile]:
    fs, path = _resolve_filesystem(folder)
    staging_path = f"{path}/_staging-{uuid.uuid4().hex}"
    with fs.open_output_stream(staging_path) as file:
        yield file
    fs.move(staging_path, f"{path}/{name}")


def _resolve_filesystem(location: str) -> tuple[FileSystem, str]:
    if not urlparse(location).scheme:
        return LocalFileSystem(), os.path.abspath(location)
    return FileSystem.from_uri(location.replace("s3a://", "s3://", 1))
