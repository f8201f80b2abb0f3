import pyarrow.parquet as pq

from cabpulse import cli
from cabpulse.llm.__main__ import main
from tests.llm.support import make_documents


def test_list_prints_job_names_and_descriptions(capsys):
    main(["list"])
    lines = capsys.readouterr().out.splitlines()
    assert "toxicity_scores" in lines and all(
        line.endswith(".") for line in lines[1::2]
    )
    assert not any(line.startswith("toxicity_model") for line in lines)


def test_run_writes_job_output(spark, monkeypatch, tmp_path):
    monkeypatch.setattr(cli, "build_session", lambda master: spark)
    make_documents(spark, [(1, "a b c d e f"), (2, None)]).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    main(
        [
            "run",
            "document_fingerprints",
            "--data",
            str(tmp_path),
            "--output",
            str(tmp_path / "result"),
        ]
    )
    actual = pq.read_table(tmp_path / "result").sort_by("doc_id").to_pylist()
    assert [(len(row["fingerprint"]), row["distinct_shingles"]) for row in actual] == [
        (32, 2),
        (0, 0),
    ]
