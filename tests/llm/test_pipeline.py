import pyarrow as pa
import pyarrow.parquet as pq

import corpus_pipeline
from cabpulse.llm.tables import DOCUMENTS
from tests.llm.support import (
    row_multiset,
    make_documents,
    measure_peak_disk_bytes,
    random_text,
)
from tests.llm.test_packing import expected_pieces, get_validated_sequence_lengths


def write_data_dir(data_dir, rows, toxic_ids=()) -> str:
    ids = pa.array([row[0] for row in rows], pa.int64())
    texts = pa.array([row[1] for row in rows], pa.string())
    nulls = pa.nulls(len(rows), pa.string())
    columns = {
        "doc_id": ids,
        "text": texts,
        "lang": nulls,
        "source": nulls,
        "n_chars": nulls.cast(pa.int64()),
    }
    pq.write_table(pa.table(columns), data_dir / "documents.parquet")
    toxic_labels = pa.array([int(row[0] in toxic_ids) for row in rows], pa.int32())
    pq.write_table(
        pa.table({"doc_id": ids, "toxic": toxic_labels}), data_dir / "labels.parquet"
    )
    return str(data_dir)


def test_each_stage_drops_expected_rows_and_rerun_reuses_outputs(
    spark, word_tokenizer, tmp_path
):
    # The toxic and low-quality texts are synthetic test data.
    clean = [(n, random_text(n, 300)) for n in range(60)] + [
        (None, random_text(60, 300)),
        (61, random_text(61, 3000)),
    ]
    toxic = [
        (n, f"{random_text(n)} {'1d10t' if n % 4 == 0 else 'idiot'}")
        for n in range(100, 130)
    ]
    low_quality = [
        (200, None),
        (201, ""),
        (202, "again and " * 99),
        (203, " | ".join(f"item{n}x" for n in range(99))),
    ]
    duplicates = [
        clean[0],
        (300, clean[1][1]),
        (301, clean[2][1].replace(" ", "  ")),
        (302, f"{clean[-1][1]} more"),
    ]
    data_dir = write_data_dir(
        tmp_path,
        clean + toxic + low_quality + duplicates,
        {doc_id for doc_id, _ in toxic},
    )

    placements = corpus_pipeline.run(spark, data_dir, str(tmp_path / "work")).collect()

    for (stage_name, _), expected_rows in zip(
        corpus_pipeline.STAGES,
        (clean + low_quality + duplicates, clean + duplicates, clean),
    ):
        stage_df = spark.read.parquet(str(tmp_path / "work" / stage_name))
        assert stage_df.schema == DOCUMENTS.read(spark, data_dir).schema
        assert row_multiset(stage_df.select("doc_id", "text")) == row_multiset(
            expected_rows
        ), stage_name
    assert row_multiset(row[:5] for row in placements) == row_multiset(
        expected_pieces(word_tokenizer, clean)
    )
    assert sum(get_validated_sequence_lengths(placements, 2048)) == sum(
        row.length for row in placements
    )
    first_run_files = sorted((tmp_path / "work").rglob("*"))
    assert row_multiset(
        corpus_pipeline.run(spark, data_dir, str(tmp_path / "work"))
    ) == row_multiset(placements)
    assert sorted((tmp_path / "work").rglob("*")) == first_run_files


def test_quality_stage_peak_disk_usage_is_bounded(spark):
    rows = [(n, random_text(n, 1000)) for n in range(1000)]
    docs = make_documents(spark, rows)
    retained_rows = []
    peak_bytes = measure_peak_disk_bytes(
        spark,
        lambda: retained_rows.extend(
            corpus_pipeline.remove_low_quality(spark, docs, "").collect()
        ),
    )
    assert row_multiset(row[:2] for row in retained_rows) == row_multiset(rows)
    assert 0 < peak_bytes < 3 * sum(len(text) for _, text in rows)


def test_empty_input(spark, word_tokenizer, tmp_path):
    assert corpus_pipeline.run(spark, write_data_dir(tmp_path, [])).collect() == []
