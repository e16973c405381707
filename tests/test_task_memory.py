"""Tests that per-task memory usage stays bounded as tables grow."""

import re
from collections.abc import Callable

import pytest
from pyspark.sql.streaming import StreamingQuery

from rxgradient import schemas
from rxgradient.plans import landing, runs, stages
from rxgradient.runtime import (
    MAX_OPEN_FILES_PER_TASK,
    ROW_GROUP_BYTES,
    use_concurrent_writers,
)
from rxgradient.sources.landing import MonthlyTable
from rxgradient.sources.store import Store
from rxgradient.streaming import catch_up
from tests.support import (
    assert_rows_equal,
    make_timestamp,
    capture_executed_plans,
    make_df,
    write_inputs,
)
from tests.worked import write_example_inputs

MAX_WRITERS_CONF = "spark.sql.maxConcurrentOutputFileWriters"
MAX_PARTITION_BYTES_CONF = "spark.sql.files.maxPartitionBytes"


def capture_partition_write_sorts(
    spark, action: Callable[[], object]
) -> list[list[str]]:
    """Run ``action`` and return the Sort operators in the plan of each partition overwrite."""
    plans = capture_executed_plans(spark, action).split("== Physical Plan ==")
    write_plans = [plan for plan in plans if "partitionoverwritemode" in plan.lower()]
    return [re.findall(r"\(\d+\) Sort\b", plan) for plan in write_plans]


def test_monthly_refresh_writes_partitions_without_sort(spark, store, tmp_path):
    inputs = write_example_inputs(tmp_path / "inputs")
    sorts = capture_partition_write_sorts(
        spark, lambda: runs.monthly_refresh(spark, inputs, store.root)
    )
    assert sorts == [[], []]


def test_interleaved_months_are_landed_without_sort(spark, store, tmp_path):
    rows = [{"resource_name": f"m-{n % 3}", "items": n} for n in range(9)]
    inputs = write_inputs(tmp_path / "inputs", prescribing=rows)

    def run_landing():
        return landing.land_monthly_partitions(spark, inputs, store.root)

    assert capture_partition_write_sorts(spark, run_landing) == [[]]
    stored_df = MonthlyTable(store).read().select("month_key", "items")
    assert_rows_equal(stored_df, [(f"m_{n % 3}", n) for n in range(9)])


def test_existing_and_reissued_months_are_written_without_sort(spark, store, tmp_path):
    existing_rows = [
        {"resource_name": name, "items": 1} for name in ("old", "quiet", "old", "quiet")
    ]
    files = [
        (1, "old", make_timestamp(1), b"ITEMS\n5"),
        (2, "new", make_timestamp(1), b"ITEMS\n7"),
    ]
    inputs = write_inputs(
        tmp_path / "inputs", prescribing=existing_rows, prescribing_files=files
    )

    def run_merge():
        return landing.replace_reissued_months(spark, inputs, store.root)

    assert capture_partition_write_sorts(spark, run_merge) == [[], []]
    stored_df = MonthlyTable(store, "national_months", key="resource_name").read()
    expected = [("old", 5), ("new", 7), ("quiet", 1), ("quiet", 1)]
    assert_rows_equal(stored_df.select("resource_name", "items"), expected)


def test_streaming_backlog_is_landed_with_concurrent_writers(
    spark, store, tmp_path, monkeypatch
):
    files = [
        (n, f"m{n}", make_timestamp(1), b"ICB_CODE,ITEMS\nQNC,%d" % n) for n in (1, 2)
    ]
    inputs = write_inputs(tmp_path / "inputs", prescribing_files=files)
    writer_limits = []
    original_await = StreamingQuery.awaitTermination

    def await_and_record_conf(query: StreamingQuery) -> None:
        original_await(query)
        writer_limits.append(spark.conf.get(MAX_WRITERS_CONF))

    monkeypatch.setattr(StreamingQuery, "awaitTermination", await_and_record_conf)
    landed_df = catch_up.stream_land_prescribing(spark, inputs, store.root)
    assert writer_limits == [str(MAX_OPEN_FILES_PER_TASK)]
    assert_rows_equal(landed_df.select("month_key", "items"), [("m1", 1), ("m2", 2)])


def test_large_file_is_aggregated_across_multiple_tasks(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.files.minPartitionNum", 1)
    template_df = make_df(
        session, "prescribing", [{"year_month": "202501", "items": 1}]
    )
    rows_df = session.range(400_000, numPartitions=1).crossJoin(
        template_df.hint("broadcast")
    )
    padded_df = rows_df.selectExpr(
        "* EXCEPT (address_1)", "sha2(string(id), 512) AS address_1"
    )
    stored_df = Store(session, str(tmp_path)).replace(stages.RAW, padded_df)
    by_task_df = stored_df.selectExpr(
        "* EXCEPT (practice_code)", "spark_partition_id() AS practice_code"
    )

    rows_per_task = [
        row["items"] for row in stages.materialize_monthly_totals(by_task_df).collect()
    ]
    assert sum(rows_per_task) == 400_000 and max(rows_per_task) < 300_000


def test_task_writes_all_partitions_when_open_file_limit_is_exceeded(spark, store):
    schema = schemas.table(items=schemas.LONG, name=schemas.STRING)
    rows = [(n, f"m{n % (MAX_OPEN_FILES_PER_TASK + 6)}") for n in range(200)]
    table = MonthlyTable(store, "months", schema, key="name")
    table.write(make_df(spark, schema, rows).coalesce(1))
    assert_rows_equal(table.read(), rows)


def test_interleaved_history_write_is_split_across_tasks(spark, store, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.files.minPartitionNum", 1)
    num_months = MAX_OPEN_FILES_PER_TASK + 6
    rows_per_month = 5000
    template_df = make_df(session, "prescribing", [{"items": 1}])
    rows_df = session.range(num_months * rows_per_month, numPartitions=1).crossJoin(
        template_df.hint("broadcast")
    )
    history_df = rows_df.selectExpr(
        "* EXCEPT (resource_name, address_1)",
        f"concat('m', id % {num_months}) AS resource_name",
        "sha2(string(id), 512) AS address_1",
    )
    source_store = Store(session, str(tmp_path / "loaded"))
    source_store.replace("prescribing", history_df)
    inputs = write_inputs(
        tmp_path / "inputs",
        prescribing_files=[(1, "m0", make_timestamp(1), b"ITEMS\n5")],
    )

    summary_df = landing.replace_reissued_months(
        session, f"{source_store.root},{inputs}", store.root
    )
    unchanged = [
        (f"m{n}", "kept", rows_per_month, rows_per_month, rows_per_month, None)
        for n in range(1, num_months)
    ]
    assert_rows_equal(
        summary_df, [("m0", "replaced", rows_per_month, 1, 5, None), *unchanged]
    )

    stored_df = MonthlyTable(store, "national_months", key="resource_name").read()
    task_ids_df = stored_df.selectExpr(
        "regexp_extract(input_file_name(), '/part-([0-9]+)') AS task"
    )
    rows_per_task = [
        count for _, count in task_ids_df.groupBy("task").count().collect()
    ]
    assert max(rows_per_task) < num_months * rows_per_month / 2


def test_streaming_backlog_is_landed_with_small_input_splits(
    spark, store, tmp_path, monkeypatch
):
    session = spark.newSession()
    files = [(1, "m1", make_timestamp(1), b"ICB_CODE,ITEMS\nQNC,1")]
    inputs = write_inputs(tmp_path / "inputs", prescribing_files=files)
    split_sizes = []
    original_await = StreamingQuery.awaitTermination

    def await_and_record_conf(query: StreamingQuery) -> None:
        original_await(query)
        split_sizes.append(session.conf.get(MAX_PARTITION_BYTES_CONF, None))

    monkeypatch.setattr(StreamingQuery, "awaitTermination", await_and_record_conf)
    catch_up.stream_land_prescribing(session, inputs, store.root)
    assert split_sizes == [str(ROW_GROUP_BYTES)]
    assert session.conf.get(MAX_PARTITION_BYTES_CONF, None) is None


def test_overlapping_writer_contexts_restore_session_conf(spark):
    first = use_concurrent_writers(spark)
    second = use_concurrent_writers(spark)
    first.__enter__()
    with pytest.raises(OSError), second:
        first.__exit__(None, None, None)
        assert spark.conf.get(MAX_WRITERS_CONF) == str(MAX_OPEN_FILES_PER_TASK)
        raise OSError
    assert spark.conf.get(MAX_WRITERS_CONF, None) is None


def test_existing_writer_limit_is_not_overridden(spark):
    session = spark.newSession()
    session.conf.set(MAX_WRITERS_CONF, 3)
    with use_concurrent_writers(session):
        assert session.conf.get(MAX_WRITERS_CONF) == "3"
    assert session.conf.get(MAX_WRITERS_CONF) == "3"
