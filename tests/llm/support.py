"""Synthetic documents and reference implementations for testing the corpus operators."""

from __future__ import annotations

import os
import random
import re
from collections import Counter
from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor, wait
from contextlib import suppress
from functools import cache

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from tokenizers import Tokenizer

from cabpulse.sources.scratch import shared_root

_SYLLABLES = "ba be do fa gi ka lo mi na pu re sa ti vo zu".split()
WORDS = [a + b + c for a in _SYLLABLES for b in _SYLLABLES for c in ("", "n", "st")]
_ZIPF_WEIGHTS = [1 / rank for rank in range(1, len(WORDS) + 1)]

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "score kept content key row ids known fingerprint component_id first count stays sketch perplexity n_words "
    "n_tokens length piece item offset findings listed_id listed_content toxic"
).split()


def random_text(seed: int, num_words: int = 120) -> str:
    return " ".join(random.Random(seed).choices(WORDS, _ZIPF_WEIGHTS, k=num_words))


# Synthetic texts that deliberately exercise edge cases.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f ",
    "one",
    "two words",
    "  It's 12:30,  they'll   wait.\n\n\tDone \n",
    "Ünïcödé ΟΔΥΣΣΕΥΣ İstanbul e\u0301 \u0301x ß 日本語のテキスト 🙂🙂 𝐛𝐨𝐥𝐝",
    "no\u00a0break \u00a0 \u2003 wide\u3000 \u0085 next \x1c \x00 nul\u2028 ",
    "a<|endoftext|>b <|endoftext|> <|startoftext|><|ENDOFTEXT|> <|end",
    "x" * 5000,
    "".join(random.Random(1).choices("abcdefghijklmnopqrstuvwxyzé", k=6000)),
    "again and " * 400,
    random_text(0, 60_000),
]
EDGE_CASE_ROWS = [
    *enumerate(EDGE_CASE_TEXTS),
    (100, random_text(1)),
    (100, random_text(1)),
    (101, random_text(2)),
    (101, random_text(3)),
    (None, random_text(4)),
    (None, None),
    (-(2**63), random_text(5)),
    (2**63 - 1, random_text(5)),
]


def make_documents(
    spark: SparkSession,
    rows: Sequence[tuple],
    partitions: int = 3,
    clashing: bool = False,
) -> DataFrame:
    """Create a DataFrame from tuples of ``doc_id``, ``text`` and an optional ``lang``, which defaults to null."""
    padded_rows = [(*row, None)[:3] for row in rows]
    schema = pa.schema({"doc_id": pa.int64(), "text": pa.string(), "lang": pa.string()})
    table = pa.table(
        [[row[col_index] for row in padded_rows] for col_index in range(3)],
        schema=schema,
    )
    for name in CONFLICTING_COLUMNS if clashing else ():
        table = table.append_column(name, pa.array([name] * len(rows), pa.string()))
    return spark.createDataFrame(table).repartition(partitions)


def row_multiset(rows: DataFrame | Iterable[tuple]) -> Counter:
    return Counter(map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows))


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


@cache
def library(path: str) -> Tokenizer:
    return Tokenizer.from_file(path)


@cache
def library_ids(path: str, text: str | None) -> tuple[int, ...]:
    return tuple(library(path).encode(text or "", add_special_tokens=False).ids)


def measure_peak_disk_bytes(spark: SparkSession, action: Callable[[], object]) -> int:
    """Return the peak disk usage, in bytes, of shuffle, spill and scratch files created while ``action`` runs."""
    local_dirs = (
        spark._jvm.org.apache.spark.SparkEnv.get()
        .blockManager()
        .diskBlockManager()
        .localDirsString()
    )
    roots = [shared_root(spark).removeprefix("file:"), *local_dirs]

    def get_file_sizes() -> dict[str, int]:
        sizes = {}
        for path in (
            f"{folder}/{name}"
            for root in roots
            for folder, _, names in os.walk(root)
            for name in names
        ):
            with suppress(FileNotFoundError):
                sizes[path] = 0 if path in existing_paths else os.path.getsize(path)
        return sizes

    existing_paths, peak_bytes = set(), 0
    existing_paths.update(get_file_sizes())
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(action)
        while wait([future], 0.05).not_done:
            peak_bytes = max(peak_bytes, sum(get_file_sizes().values()))
        future.result()
    return peak_bytes


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def uses_python_udf(df: DataFrame) -> bool:
    return bool(re.search("EvalPython|InPandas|InArrow", get_physical_plan(df)))
