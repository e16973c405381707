import random
from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from rxgradient import schemas
from rxgradient.streaming import catch_up, jobs, upserts
from rxgradient.streaming.upserts import UpsertTable
from tests.support import (
    make_arrow_table,
    assert_rows_equal,
    assert_table_equal,
    make_timestamp,
    make_df,
    make_sensor_file,
    run_named_query,
    write_inputs,
)


def prescribing_rows(draw: random.Random) -> list[dict]:
    choices = {
        "year_month": ["202501", "2025-01", "2025-02", "pending", None],
        "practice_code": ["P", "P", "Q", "", None, f"new{draw.random()}"],
        "practice_name": ["Alder", "birch", None],
        "postcode": ["QA1 1AA", None],
        "bnf_chemical_substance_code": ["0403A", "0403B", "0201A", None],
        "items": [0, 7, 300, None],
        "actual_cost": [Decimal("1.00001"), None],
    }
    return [
        {name: draw.choice(values) for name, values in choices.items()}
        for _ in range(40)
    ]


def downloaded_files(draw: random.Random) -> list[tuple]:
    contents = [
        b"ICB_CODE,ITEMS\nQNC,1\nQNC,1\nZZZ,2",
        b"items,commissioner\n3,Staffordshire",
        b"",
    ]
    return [
        (draw.getrandbits(60), draw.choice(["RX 1", "RX 2"]), make_timestamp(1), c)
        for c in contents
    ]


def sensor_files(draw: random.Random) -> list[tuple]:
    lines = [
        f"01-0{draw.randint(1, 3)}-2025,{draw.randint(-9, 999) / 100}" for _ in range(9)
    ]
    contents = [make_sensor_file("Date,NO2", *lines), "<!DOCTYPE html>", None]
    return [
        (f"X_{draw.getrandbits(30)}.csv", make_timestamp(1), content)
        for content in contents
    ]


LOOKUPS = {
    "postcode_directory": [("QA1 1AA", "N")],
    "area_crosswalk": [("A", "N")],
    "deprivation": [{"fid": 1, "lsoa11cd": "A", "imd19": 5}],
}


def append_input_file(data_dir: Path, table: str, rows: list) -> None:
    """Add a file to an input table that is a folder."""
    folder = data_dir / f"{table}.parquet"
    folder.mkdir(parents=True, exist_ok=True)
    part = folder / f"{len(list(folder.iterdir()))}.parquet"
    pq.write_table(make_arrow_table(schemas.INPUT_SCHEMAS[table], rows), part)


@pytest.mark.parametrize(
    ("job", "table", "make_rows"),
    [
        (catch_up.stream_land_prescribing, "prescribing_files", downloaded_files),
        (catch_up.stream_practice_dimension, "prescribing", prescribing_rows),
        (catch_up.stream_air_quality, "sensor_files", sensor_files),
    ],
)
def test_each_restart_takes_in_exactly_the_new_files(
    spark, tmp_path, job, table, make_rows
):
    draw, so_far = random.Random(0), []
    for run in range(2):
        arrived = make_rows(draw)
        so_far += arrived
        append_input_file(tmp_path / "drop", table, arrived)

        result = job(spark, str(tmp_path / "drop"), str(tmp_path / "store"))

        everything = write_inputs(tmp_path / f"after_{run}", **{table: so_far})
        assert_table_equal(result, run_named_query(everything, job.__name__))


@pytest.mark.parametrize(
    "job",
    [
        catch_up.stream_monthly_prescribing,
        catch_up.stream_monthly_rates,
        catch_up.stream_quintile_totals,
    ],
)
def test_a_stop_between_storing_and_committing_doubles_nothing(
    spark, tmp_path, monkeypatch, job
):
    draw = random.Random(1)
    batches = [prescribing_rows(draw) for _ in range(3)]
    for table, rows in [*LOOKUPS.items(), *(("prescribing", rows) for rows in batches)]:
        append_input_file(tmp_path / "drop", table, rows)
    arguments = (spark, str(tmp_path / "drop"), str(tmp_path / "store"))
    upsert = UpsertTable.upsert

    def upsert_then_stop(table, changes, batch_id):
        upsert(table, changes, batch_id)
        if batch_id == 1:
            raise RuntimeError("stopped for the test")

    with monkeypatch.context() as patched, pytest.raises(StreamingQueryException):
        patched.setattr(UpsertTable, "upsert", upsert_then_stop)
        job(*arguments)

    everything = write_inputs(tmp_path / "all", prescribing=sum(batches, []), **LOOKUPS)
    assert_table_equal(job(*arguments), run_named_query(everything, job.__name__))


def test_snapshots_keep_other_keys_and_count_only_when_complete(
    spark, store, monkeypatch
):
    monkeypatch.setattr(upserts, "BATCHES_PER_SNAPSHOT", 2)
    schema = schemas.table(key=schemas.STRING, value=schemas.INT)
    table = UpsertTable(store, "values", schema, ["key"])
    batches = [[("a", 1), (None, 1)], [("b", 2)], [(None, 3)], [("b", 4)]]
    for batch_id, changes in enumerate(batches):
        table.upsert(make_df(spark, schema, changes), batch_id)
    Path(store.path("values"), "snapshot_4").mkdir()

    assert "snapshot_2" in store.folder("values").names()
    assert_rows_equal(table.read(), [("a", 1), (None, 3), ("b", 4)])


def test_a_partitioned_folder_comes_in_three_batches_each_read_once(
    spark, store, tmp_path
):
    month = tmp_path / "drop" / "prescribing.parquet" / "resource_name=RX"
    month.mkdir(parents=True)
    for number in range(9):
        rows = make_arrow_table(
            schemas.PRESCRIBING_RECORD, prescribing_rows(random.Random(number))
        )
        pq.write_table(rows, month / f"{number}.parquet")

    arriving = catch_up.stream_input(store, str(tmp_path / "drop"), "prescribing")
    query = (
        jobs.monthly_rates(arriving, store).writer.trigger(availableNow=True).start()
    )
    query.awaitTermination()

    assert [progress.numInputRows for progress in query.recentProgress] == [120] * 3


def test_state_is_kept_in_rocksdb_and_counts_outsized_readings(spark, store, tmp_path):
    for name, value in {"X_2024.csv": "10", "X_2025.csv": "9.99e37"}.items():
        content = make_sensor_file("Date,NO2", f"1-1-2025,{value}")
        append_input_file(
            tmp_path / "drop", "sensor_files", [(name, make_timestamp(1), content)]
        )

    arriving = catch_up.stream_input(store, str(tmp_path / "drop"), "sensor_files")
    job = jobs.air_quality(arriving, store)
    query = job.writer.trigger(availableNow=True).start()
    query.awaitTermination()

    assert_rows_equal(job.read(), [("X", "NO2", 2025, 1, 2, 4.995e37)])
    assert "rocksdbPutCount" in query.lastProgress.stateOperators[0].customMetrics
