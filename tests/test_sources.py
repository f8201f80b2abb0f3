"""Tests for persisted tables, report logs and message topics."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrameWriter
from pyspark.sql.streaming import DataStreamReader

from cabpulse.concurrency import run_concurrently
from cabpulse.operators.monthly_merge import ZoneHourTable
from cabpulse.sources.folders import Folder
from cabpulse.sources.scratch import (
    compute_scratch_table,
    scratch_scope,
    scratch_table,
    shared_root,
)
from cabpulse.sources.stores import (
    AppendTable,
    KeyedTable,
    PartStore,
    TimePartitionedTable,
    Reports,
)
from cabpulse.sources.tables import ENVELOPE_SCHEMA, TRIP_START_MESSAGES
from cabpulse.sources.topics import folder_broker, kafka_broker
from cabpulse.streaming.runtime import StateGranularity, to_table
from cabpulse.streaming.stages import HOURLY
from tests.support import (
    timestamp_at,
    build_envelopes,
    track_input_files,
    create_df,
    get_period_partitions,
    read_report,
    collect_sorted_rows,
    read_committed_rows,
    trip,
    create_trips_df,
)

KEY_VALUE_SCHEMA = "key int, value string"


def test_failed_write_exposes_no_partial_output_and_can_be_retried(spark, work):
    def write_and_fail(path):
        Folder(spark, path).write_text("half.txt", "half")
        raise OSError("the disk is gone")

    with pytest.raises(OSError):
        (work / "table").create_once(write_and_fail)
    assert work.names() == []
    for text in ("first", "second"):
        (work / "table").create_once(
            lambda path, text=text: Folder(spark, path).write_text("all.txt", text)
        )
    assert (work / "table").names() == ["all.txt"]
    assert Path(work.path, "table/all.txt").read_text() == "first"


def test_append_table_is_idempotent_per_label_and_retry_reads_same_prior_part(
    spark, work
):
    table = AppendTable(work, KEY_VALUE_SCHEMA)
    assert collect_sorted_rows(table.read()) == []
    for key, label in enumerate(["b-9", "a-10", "b-9", "c"]):
        table.append(create_df(spark, KEY_VALUE_SCHEMA, [(key, label)]), label)
    assert collect_sorted_rows(table.read()) == [(0, "b-9"), (1, "a-10"), (3, "c")]
    assert collect_sorted_rows(table.newest_part(before="c")) == [(1, "a-10")]


def test_keyed_table_keeps_latest_row_per_key_and_limits_parts_read(spark, work):
    table = KeyedTable(work, KEY_VALUE_SCHEMA, ["key"], parts_per_read=2)
    for label, keys in [
        ("a", [1, 2]),
        ("b", [2]),
        ("c", [3]),
        ("d", [1]),
        ("c", [1, 4]),
        ("a", [1]),
    ]:
        table.upsert(
            create_df(spark, KEY_VALUE_SCHEMA, [(key, label) for key in keys]), label
        )
    assert collect_sorted_rows(table.read()) == [(1, "d"), (2, "b"), (3, "c")]
    assert len({Path(file).parent for file in table.read().inputFiles()}) == 2


def test_monthly_loads_merge_in_any_order_and_are_idempotent(spark, work):
    trips_by_file = {
        "2023-06": [trip(timestamp_at(minutes=1)), trip(timestamp_at(minutes=2))],
        "2023-07": [trip(timestamp_at(minutes=9))],
    }
    table = ZoneHourTable(work)
    for name in ("2023-07", "2023-06", "2023-07"):
        table.load(name, create_trips_df(spark, trips_by_file[name]))
    assert collect_sorted_rows(table.read()) == [
        (timestamp_at(), 1, 3, timestamp_at(minutes=1), timestamp_at(minutes=9), 2)
    ]


def test_monthly_load_reads_and_rewrites_only_affected_partitions(
    spark, work, monkeypatch
):
    table = ZoneHourTable(work)
    table.load(
        "summer",
        create_trips_df(
            spark, [trip(timestamp_at(days=30 * month)) for month in range(3)]
        ),
    )
    input_files = track_input_files(monkeypatch, TimePartitionedTable, "newest_parts")
    table.load(
        "autumn",
        create_trips_df(
            spark, [trip(timestamp_at(days=60)), trip(timestamp_at(days=90))]
        ),
    )
    assert get_period_partitions(input_files) == {"2023-08"}
    assert [len((work / month).names()) for month in work.names()] == [1, 1, 2, 1]
    assert collect_sorted_rows(table.read(), "hour_start", "trip_count") == [
        (timestamp_at(days=30 * n), 1 + (n == 2)) for n in range(4)
    ]


def test_retry_completes_load_interrupted_between_partitions(spark, work, monkeypatch):
    trips_df = create_trips_df(
        spark, [trip(timestamp_at()), trip(timestamp_at(days=30))]
    )
    original_move = Folder.move_to
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(
            Folder,
            "move_to",
            lambda src, dst: (
                1 / 0 if src.name == "period=2023-07" else original_move(src, dst)
            ),
        )
        ZoneHourTable(work).load("file", trips_df)
    ZoneHourTable(work).load("file", trips_df)
    assert collect_sorted_rows(
        ZoneHourTable(work).read(), "hour_start", "trip_count"
    ) == [(timestamp_at(), 1), (timestamp_at(days=30), 1)]


def test_part_store_adds_and_finds_latest_part_without_directory_listing(
    spark, work, monkeypatch
):
    def write_empty_part(path):
        Folder(spark, path).ensure()

    for batch_id in range(20):
        PartStore(work).add(f"batch-{batch_id}", write_empty_part)
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(Folder, "move_to", lambda *args: 1 / 0)
        PartStore(work).add("last", write_empty_part)
    monkeypatch.setattr(Folder, "names", lambda folder: pytest.fail("listed"))
    store = PartStore(work)
    assert (
        "batch-3" in store
        and "last" not in store
        and store.newest_label() == "batch-19"
    )
    assert store.add("last", write_empty_part).endswith("/0000000022-last")
    assert next(store.newest_first(before="last")).path.endswith("/0000000020-batch-19")


def test_report_preserves_write_order(spark, work):
    log = Reports(work).daily
    assert list(log.lines()) == []
    for label, lines in [("z", ["b", "a\n"]), ("none", []), ("y", ["c"])]:
        log.append(
            create_df(spark, "line string", [[line] for line in lines]).orderBy("line"),
            label,
        )
    assert collect_sorted_rows(log.read()) == [(1, "a"), (2, ""), (3, "b"), (4, "c")]


def test_scratch_scope_cleans_up_only_its_own_tables(spark):
    def exists(df):
        return Folder(spark, df.inputFiles()[0]).exists()

    outer_df = scratch_table(spark.range(1))
    intermediate_dfs = []
    with scratch_scope():
        result_df = compute_scratch_table(
            spark,
            lambda: intermediate_dfs.append(scratch_table(spark.range(3)))
            or intermediate_dfs[0],
        )
        assert not exists(intermediate_dfs[0]) and result_df.count() == 3
    assert not exists(result_df) and exists(outer_df)


def test_labeled_note_is_logged_once(work):
    for line, label in [
        ("one", "first"),
        ("again", "first"),
        ("two", None),
        ("two", None),
    ]:
        Reports(work).check.note([line], label)
    assert [
        line.split("] ")[1] for line in read_report(work, "check").splitlines()
    ] == ["one", "two", "two"]


def test_folder_topic_offsets_increase_across_batches(spark, work):
    topic = folder_broker(work)("letters")
    for label, letters in [("z", "abcde"), ("none", ""), ("y", "fg"), ("z", "again")]:
        topic.publish(
            create_df(spark, ENVELOPE_SCHEMA, build_envelopes(letters)).orderBy(
                "msg_value"
            ),
            label,
        )
    offsets, letters = zip(
        *collect_sorted_rows(topic.read(), "msg_offset", "msg_value"), strict=True
    )
    assert "".join(letters) == "abcdefg" and len(set(offsets)) == 7


def test_topic_retention_expires_old_parts_without_data_loss_for_caught_up_subscriber(
    spark, work
):
    topic = folder_broker(work, retention=2)("letters")
    subscriber = to_table("letters", topic.subscribe(), work, StateGranularity.NONE)
    for letter in "abcda":
        topic.publish(
            create_df(spark, ENVELOPE_SCHEMA, build_envelopes(letter)), letter
        )
        subscriber.catch_up()
    assert (work / "topics/letters").names() == ["0000000003-c", "0000000004-d"]
    assert [
        letter
        for _, letter in collect_sorted_rows(
            subscriber.written(), "msg_offset", "msg_value"
        )
    ] == list("abcd")


def test_kafka_publish_skips_already_published_label(spark, work, monkeypatch):
    save_calls = []
    monkeypatch.setattr(
        DataFrameWriter, "save", lambda writer, **options: save_calls.append(options)
    )
    topic = kafka_broker(work, "broker.invalid:9092", {"kafka.acks": "all"})(
        "daily-counts"
    )
    for _ in range(2):
        topic.publish(
            create_df(spark, ENVELOPE_SCHEMA, build_envelopes(["{}"])), "daily-1"
        )
    kafka_options = {
        "kafka.bootstrap.servers": "broker.invalid:9092",
        "kafka.acks": "all",
    }
    assert save_calls == [
        {"format": "kafka", "mode": "append", "topic": "daily-counts", **kafka_options}
    ]


def test_counts_are_published_to_kafka_in_time_order_from_single_partition(
    spark, work, monkeypatch
):
    monkeypatch.setattr(
        DataFrameWriter,
        "save",
        lambda writer, **options: writer.parquet(f"{work.path}/sent"),
    )
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    hourly_df = create_df(
        session,
        HOURLY.schema,
        [(timestamp_at(hours=-hour), 1, None, None) for hour in range(200)],
    )
    HOURLY.publish(hourly_df, kafka_broker(work, "broker.invalid:9092"), "hourly-1")
    keys = [record["key"] for record in read_committed_rows(work, "sent")]
    assert (
        len((work / "sent").names()) == 1 and len(keys) == 200 and keys == sorted(keys)
    )


def test_kafka_records_are_converted_to_envelopes(spark, work, monkeypatch):
    kafka_df = spark.sql(
        "SELECT NULL::binary AS key, '{}'::binary AS value, id::int AS partition, 5L AS offset, "
        "TIMESTAMP '2023-06-05 00:00:00Z' AS timestamp FROM range(2)"
    )
    load_calls = []
    monkeypatch.setattr(
        DataStreamReader,
        "load",
        lambda reader, **options: load_calls.append(options) or kafka_df,
    )
    topic = kafka_broker(work, "broker.invalid:9092")("trip-start")
    topic.subscribe()
    first, second = collect_sorted_rows(topic.subscribe_to_new(work))
    assert first[0] < second[0] and first[1:] == second[1:] == (
        timestamp_at(),
        None,
        "{}",
    )
    subscriptions = [
        (options["subscribe"], options["startingOffsets"]) for options in load_calls
    ]
    assert subscriptions == [("trip-start", "earliest"), ("trip-start", "latest")]


def test_streaming_from_missing_path_raises(spark, tmp_path):
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        TRIP_START_MESSAGES.stream(spark, str(tmp_path))


def test_shared_root_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        shared_root(SimpleNamespace(sparkContext=context, conf={}))


def test_concurrent_actions_all_finish_before_error_is_raised(spark):
    assert run_concurrently(spark, spark.range(2).count, spark.range(3).count) == [2, 3]
    results = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: results.append(spark.range(3).count())
        )
    assert results == [3]
