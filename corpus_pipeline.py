"""Build training sequences from raw documents: toxicity and quality filtering, near-deduplication and packing.

Each stage takes a Spark session, the previous stage's output and the data directory. The three filters preserve
all input columns, regardless of their names. Empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cabpulse.llm import jobs, quality, simhash, toxicity
from cabpulse.llm.tables import DOCUMENTS
from cabpulse.sources.scratch import scratch_scope, work_folder


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows with a toxicity score of at least 0.5. Each row is scored on its full text, treating null as empty."""
    return toxicity.drop_toxic(docs, jobs.toxicity_model(spark, docs, sf_dir))


def remove_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop null, short and repetitive texts, and those outside their language's perplexity range. Keep duplicates."""
    return quality.drop_low_quality(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the lowest ID (nulls last) per SimHash cluster (3-word shingles, Hamming distance <= 3)."""
    return simhash.drop_near_duplicates(docs, shingle_words=3, radius=3)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 2048-token sequences. Long texts are split, and a null text yields only the EOS token."""
    return jobs.build_packing_plan(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("quality_rules", remove_low_quality),
    ("simhash_near_dedup", remove_near_duplicates),
    ("best_fit_packing", pack),
]


def run(spark: SparkSession, sf_dir: str, work_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, writing each output as Parquet for the next stage to read.

    Rerunning with the same ``work_dir`` resumes after the last completed stage.
    """
    work = work_folder(spark, work_dir)
    docs = DOCUMENTS.read(spark, sf_dir)
    for name, stage in STAGES:
        output_dir = work / name
        with scratch_scope():
            docs = (
                spark.read.parquet(output_dir.path)
                if output_dir.exists()
                else output_dir.store(stage(spark, docs, sf_dir))
            )
    return docs
