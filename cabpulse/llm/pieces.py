"""Tokenize documents and split them into pieces that fit in a training sequence."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from cabpulse.llm import ragged
from cabpulse.llm.tables import select_id_and_text
from cabpulse.llm.tasks import map_slices
from cabpulse.llm.tokenizer import load_tokenizer

SEQUENCE_TOKENS = 2048
PIECE_KEYS_SCHEMA = "doc_id bigint, piece int, start bigint, length bigint"


def split_into_pieces(
    docs: pa.RecordBatch, tokenizer_path: str, capacity: int, eos_id: int
) -> pa.RecordBatch:
    """Compute the output rows of ``tokenize_into_pieces`` for one slice of documents."""
    token_ids, bounds = ragged.from_lists(
        load_tokenizer(tokenizer_path).encode(docs["text"])
    )
    token_ids = np.insert(token_ids, bounds[1:], eos_id).astype("<u4")
    doc_lengths = np.diff(bounds) + 1
    piece_counts = -(-doc_lengths // capacity)
    doc_idx = np.repeat(np.arange(len(docs)), piece_counts)
    piece_idx = ragged.concat_ranges(np.zeros_like(piece_counts), piece_counts)
    piece_lengths = np.minimum(doc_lengths[doc_idx] - piece_idx * capacity, capacity)
    return pa.record_batch(
        {
            "doc_id": docs["doc_id"].take(doc_idx),
            "piece": piece_idx.astype(np.int32),
            "start": piece_idx * capacity,
            "length": piece_lengths,
            "ids": ragged.to_binary(token_ids, ragged.lengths_to_bounds(piece_lengths)),
        }
    )


def tokenize_into_pieces(
    docs: DataFrame,
    tokenizer_path: str,
    capacity: int = SEQUENCE_TOKENS,
    eos_id: int = 0,
) -> DataFrame:
    """Tokenize each document, append ``eos_id``, and split it without truncation if it exceeds ``capacity``.

    Returns ``doc_id``, ``piece`` (zero-based), ``start`` (token offset in the document), ``length`` and ``ids`` (binary,
    little-endian uint32). A null or empty text yields one piece containing only ``eos_id``. Duplicate rows and null ids
    are processed like any other row, other columns are dropped, and empty input produces empty output.
    """
    return map_slices(
        select_id_and_text(docs),
        lambda batch: split_into_pieces(
            batch, tokenizer_path, capacity, eos_id
        ).columns,
        f"{PIECE_KEYS_SCHEMA}, ids binary",
    )
