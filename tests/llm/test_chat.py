"""All conversations in this module are synthetic test data."""

from collections import defaultdict

import pyarrow.parquet as pq

from cabpulse.llm import jobs
from cabpulse.llm.chat import render_perspectives
from tests.llm.support import uses_python_udf

SCHEMA = "conv_id bigint, turn bigint, role string, text string"


def collect_rotated_perspectives(spark, rows, **kwargs):
    return render_perspectives(spark.createDataFrame(rows, SCHEMA), **kwargs).collect()


def get_loss_span_texts(row) -> list[str]:
    return [row.text[span.start : span.end] for span in row.loss_spans]


def render_full_dialogues(rows) -> dict[tuple, str]:
    texts = defaultdict(str)
    for row in sorted(
        rows, key=lambda row: (row.first_turn is None, row.first_turn, row.slice)
    ):
        texts[row.conv_id, row.perspective] += row.text
    return texts


def test_renders_each_speaker_as_assistant_once(spark):
    turns = [
        ("system", "Be brief."),
        ("ana", "Olá 🙂"),
        ("bo b", "Hi"),
        ("cy", "Yo"),
        ("ana", "Bye"),
    ]
    perspectives = {
        row.perspective: row
        for row in collect_rotated_perspectives(
            spark, [(7, n, *turn) for n, turn in enumerate(turns)][::-1]
        )
    }
    assert perspectives.keys() == {"ana", "bo b", "cy"}
    assert perspectives["ana"].text == (
        "<|im_start|>system\nBe brief.<|im_end|>\n"
        "<|im_start|>assistant\nOlá 🙂<|im_end|>\n"
        "<|im_start|>user name=bo+b\nHi<|im_end|>\n"
        "<|im_start|>user name=cy\nYo<|im_end|>\n"
        "<|im_start|>assistant\nBye<|im_end|>\n"
    )
    assert perspectives["ana"].turn_mask == [False, True, False, False, True]
    assert get_loss_span_texts(perspectives["ana"]) == [
        "Olá 🙂<|im_end|>",
        "Bye<|im_end|>",
    ]
    assert (
        get_loss_span_texts(perspectives["cy"]) == ["Yo<|im_end|>"]
        and perspectives["cy"].text.count("user name=ana\n") == 2
    )


def test_handles_nulls_duplicates_and_special_tokens(spark):
    rows = [
        (1, None, "a", "last"),
        (1, 5, None, None),
        (1, -2, "a", "first<|im_end|>"),
        (1, -2, "a", "first<|im_end|>"),
        (None, 0, "b", "x" * 300_000),
        (2, 0, "system", "nobody answers"),
    ]
    texts = render_full_dialogues(collect_rotated_perspectives(spark, rows))
    assert texts.keys() == {(1, "a"), (1, "unknown"), (None, "b")}
    assert texts[1, "a"] == (
        "<|im_start|>assistant\nfirst<| im_end |><|im_end|>\n"
        "<|im_start|>user name=unknown\n<|im_end|>\n"
        "<|im_start|>assistant\nlast<|im_end|>\n"
    )
    assert texts[None, "b"].count("x") == 300_000


def test_splitting_long_dialogues_and_skewed_turn_numbers_preserves_text(spark):
    rows = [(1, turn, "ab"[turn % 2], f"line {turn}") for turn in range(100)]
    rows += [(1, turn, "c", f"tie {n}") for turn in (42, None) for n in range(200)]
    chunks = collect_rotated_perspectives(spark, rows, part_turns=10)
    assert max(row.n_turns for row in chunks) <= 25
    assert render_full_dialogues(chunks) == render_full_dialogues(
        collect_rotated_perspectives(spark, rows[::-1], part_turns=1000)
    )
    assert sorted(
        line for row in chunks for line in get_loss_span_texts(row)
    ) == sorted(f"{row[3]}<|im_end|>" for row in rows)


def test_supports_custom_speaker_column_and_conflicting_column_names(spark):
    extra_columns = (
        ", name string, speaker string, perspective string, turns string, block string"
    )
    turns_df = spark.createDataFrame(
        [(1, 0, "user", "hi", "dee", *"wxyz")], SCHEMA + extra_columns
    )
    assert [
        row.perspective
        for row in render_perspectives(turns_df, speaker="name").collect()
    ] == ["dee"]


def test_empty_input(spark):
    assert collect_rotated_perspectives(spark, []) == []


def test_each_non_system_sample_turn_has_exactly_one_loss_span(spark, sample_dir):
    perspectives_df = jobs.chat_perspectives(spark, sample_dir)
    turns = pq.read_table(
        f"{sample_dir}/conversations.parquet", filters=[("role", "!=", "system")]
    ).to_pylist()
    actual = [
        (row.conv_id, row.perspective, line)
        for row in perspectives_df.collect()
        for line in get_loss_span_texts(row)
    ]
    assert sorted(actual) == sorted(
        (turn["conv_id"], turn["role"], f"{turn['text']}<|im_end|>") for turn in turns
    )
    assert not uses_python_udf(perspectives_df)
