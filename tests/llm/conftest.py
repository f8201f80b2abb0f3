from __future__ import annotations

import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession

from cabpulse.llm import jobs
from cabpulse.llm.tokenizer import resolve_tokenizer_path
from cabpulse.operators.joins import as_lookup
from tests.llm.support import EDGE_CASE_ROWS, make_documents


@pytest.fixture(scope="session")
def tokenizer_dir() -> str:
    return os.environ.get("TOKENIZER_DIR") or pytest.skip("TOKENIZER_DIR is not set")


@pytest.fixture(scope="session")
def word_tokenizer(tokenizer_dir: str) -> str:
    return resolve_tokenizer_path(jobs.WORD_TOKENIZER, tokenizer_dir)


@pytest.fixture(scope="session", params=[jobs.WORD_TOKENIZER, jobs.BYTE_TOKENIZER])
def any_tokenizer(request: pytest.FixtureRequest, tokenizer_dir: str) -> str:
    return resolve_tokenizer_path(request.param, tokenizer_dir)


@pytest.fixture(scope="session")
def odd_docs(spark: SparkSession) -> DataFrame:
    """Provide documents with nulls, empty and very long texts, duplicate rows and IDs, and conflicting column names."""
    return make_documents(spark, EDGE_CASE_ROWS, clashing=True)


@pytest.fixture(scope="session")
def no_docs(spark: SparkSession) -> DataFrame:
    return make_documents(spark, [], clashing=True)


@pytest.fixture
def unbroadcast(spark: SparkSession, monkeypatch: pytest.MonkeyPatch) -> SparkSession:
    """Provide a Spark session with broadcast joins disabled to simulate a very large corpus."""
    monkeypatch.setattr(as_lookup, "__defaults__", (-1,))
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


@pytest.fixture(scope="session")
def sample_texts(sample_dir: str) -> dict[int, str]:
    table = pq.read_table(f"{sample_dir}/documents.parquet")
    return dict(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))


@pytest.fixture(scope="session")
def sample_labels(sample_dir: str) -> dict[int, dict]:
    return {
        row["doc_id"]: row
        for row in pq.read_table(f"{sample_dir}/labels.parquet").to_pylist()
    }
