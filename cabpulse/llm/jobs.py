"""Jobs that run the corpus operators with production settings, given a Spark session and a data directory."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cabpulse.llm import (
    bpe,
    chat,
    fingerprints,
    licenses,
    packing,
    pieces,
    quality,
    simhash,
    token_counts,
    token_shards,
    toxicity,
)
from cabpulse.llm.tables import CONVERSATIONS, DOCUMENTS, LABELS
from cabpulse.llm.tokenizer import resolve_tokenizer_path
from cabpulse.sources.scratch import work_folder

WORD_TOKENIZER = "word_bpe_49k.json"
BYTE_TOKENIZER = "byte_bpe_50k.json"
TOKEN_LIMIT = 1024


def _is_held_out() -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def toxicity_model(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> toxicity.ToxicityModel:
    """Fit a toxicity model on ``docs`` using the labels in ``data_dir``, excluding the 20% holdout set."""
    return toxicity.fit_toxicity(
        docs, LABELS.read(spark, data_dir).filter(~_is_held_out())
    )


def build_packing_plan(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Assign each document piece a position in a 2048-token sequence, and include the CRC-32 of its token ids."""
    pieces_df = pieces.tokenize_into_pieces(
        docs, resolve_tokenizer_path(WORD_TOKENIZER, tokenizer_dir)
    )
    return packing.pack_sequences(
        pieces_df.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    )


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex-encoded bottom-k sketch and estimated number of distinct shingles."""
    sketches_df = fingerprints.sketch_documents(DOCUMENTS.read(spark, data_dir))
    return sketches_df.select(
        "doc_id",
        fingerprints.sketch_to_hex(F.col("sketch")).alias("fingerprint"),
        "distinct_shingles",
    )


def packed_sequences(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the sequence and offset of every document piece, packed to minimize padding."""
    return build_packing_plan(DOCUMENTS.read(spark, data_dir), tokenizer_dir)


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per paragraph that states a license, or one ``unknown`` family row for a document with none."""
    docs = DOCUMENTS.read(spark, data_dir)
    findings_df = licenses.scan_licenses(docs, licenses.fit_license_model(docs))
    return findings_df.select("doc_id", F.inline_outer("findings")).fillna(
        {"family": licenses.UNKNOWN, "confirmed": False}
    )


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and the SHA-256 digests of its token ids and decoded text."""
    path = resolve_tokenizer_path(WORD_TOKENIZER, tokenizer_dir)
    return bpe.encode_documents(
        DOCUMENTS.read(spark, data_dir), path, decode=True
    ).select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
        "shared_chunks",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and prediction, and whether its label was held out from training."""
    docs = DOCUMENTS.read(spark, data_dir)
    scored_df = toxicity.score_toxicity(docs, toxicity_model(spark, docs, data_dir))
    predicted = (F.col("score") >= toxicity.THRESHOLD).cast("int")
    return scored_df.select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "score",
        predicted.alias("predicted"),
    )


def training_shards(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write all documents to the work directory as packed token id matrices, and return each piece's location."""
    path = resolve_tokenizer_path(WORD_TOKENIZER, tokenizer_dir)
    return token_shards.write_token_shards(
        DOCUMENTS.read(spark, data_dir), path, work_folder(spark, work_dir).path
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word, symbol and repetition counts, filter decision, perplexity and perplexity band."""
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    word_model_cols = (
        "perplexity",
        "own_perplexity",
        "band_low",
        "band_high",
        "margin",
        "unigram_perplexity",
    )
    shape_model_cols = (
        "shape_perplexity",
        "own_shape_perplexity",
        "shape_low",
        "shape_high",
    )
    quality_df = quality.evaluate_quality(DOCUMENTS.read(spark, data_dir))
    return quality_df.select(
        "doc_id",
        *count_cols,
        "base_failed",
        "kept",
        *word_model_cols,
        *shape_model_cols,
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex-encoded SimHash and the smallest id in its near-duplicate group."""
    groups_df = simhash.simhash_groups(DOCUMENTS.read(spark, data_dir))
    return groups_df.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def document_token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds 1024 tokens."""
    counts_df = token_counts.count_tokens(
        DOCUMENTS.read(spark, data_dir),
        resolve_tokenizer_path(BYTE_TOKENIZER, tokenizer_dir),
    )
    return counts_df.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def chat_perspectives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render each conversation as one training text per participant, with its loss spans."""
    return chat.render_perspectives(CONVERSATIONS.read(spark, data_dir))
