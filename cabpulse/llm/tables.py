"""Corpus input tables in a data folder, and the document projection shared by the operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabpulse.sources.tables import InputTable

DOCUMENTS = InputTable(
    "documents",
    "doc_id bigint, text string, lang string, source string, n_chars bigint",
)
LABELS = InputTable("labels", "doc_id bigint, quality int, toxic int")
CONVERSATIONS = InputTable(
    "conversations", "conv_id bigint, turn bigint, role string, text string"
)


def sanitized_text() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings and invalid UTF-8 bytes by U+FFFD."""
    return F.make_valid_utf8(F.coalesce("text", F.lit("")))


def select_id_and_text(docs: DataFrame, *extra_cols: Column) -> DataFrame:
    """Select only ``doc_id``, sanitized ``text`` and ``extra_cols``, avoiding name collisions with operator output."""
    return docs.select(
        F.col("doc_id").cast("bigint").alias("doc_id"),
        sanitized_text().alias("text"),
        *extra_cols,
    )
