"""Integration tests that run jobs in sequence on a shared store, starting from raw files."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from rxgradient.errors import JobError
from rxgradient.plans import air, deprivation, geography, landing
from tests.support import (
    assert_rows_equal,
    assert_table_equal,
    get_test_data_dir,
    run_named_query,
    to_sorted_tuples,
)


def test_imported_downloads_are_readable_by_downstream_jobs(spark, store, tmp_path):
    data_dir = get_test_data_dir("sf0.001")
    sensor_dir = tmp_path / "downloads" / "sensor_files"
    sensor_dir.mkdir(parents=True)
    for file in pq.read_table(f"{data_dir}/sensor_files.parquet").to_pylist():
        Path(sensor_dir, file["file_name"]).write_bytes(
            (file["content"] or "").encode()
        )

    landing.import_downloads(spark, str(sensor_dir.parent), store.root)

    assert_table_equal(
        air.sensor_file_audit(spark, store.root),
        run_named_query(data_dir, "sensor_file_audit"),
    )
    with pytest.raises(JobError, match="not replaced"):
        landing.import_downloads(
            spark, str(sensor_dir.parent), f"file:{sensor_dir.parent}/"
        )


def test_monthly_csv_files_are_ingested_only_once(
    spark, store, tmp_path_factory, caplog
):
    csv_dir = tmp_path_factory.mktemp("months")
    (csv_dir / "RX 2025-01.csv").write_text("ICB_CODE,ITEMS\nQNC,1\nZZZ,2\n")
    landing.land_csv_folder(spark, str(csv_dir), store.root)
    (csv_dir / "RX 2025-01.csv").write_text("ICB_CODE,ITEMS\nQNC,100\n")
    (csv_dir / "RX 2025-02.csv").write_text("items,commissioner\n3,Staffordshire\n")
    (csv_dir / "RX [3] 5%+é").mkdir()
    (csv_dir / "RX [3] 5%+é" / "a.csv").write_text("ITEMS,ICB,NOTE\n4,qnc\n5,ZZZ,QNC")
    (csv_dir / "RX [3] 5%+é" / "b.csv").write_text("ICB,ITEMS\nQNC,6")
    (csv_dir / "RX 2025-04.csv").write_text("BOARD,ITEMS\nQNC,7\n")

    raw_df = landing.land_csv_folder(spark, str(csv_dir), store.root)

    expected = [
        ("RX_2025_01", 1),
        ("RX_2025_02", 3),
        ("RX__3__5__é", 4),
        ("RX__3__5__é", 6),
    ]
    assert_rows_equal(raw_df.select("month_key", "items"), expected)
    assert "Nothing was landed for RX_2025_04" in caplog.text


def test_store_listed_first_takes_precedence_over_source_tables(spark, store):
    data_dir = get_test_data_dir("sf0.01")
    search_path = f"{store.root},{data_dir}"
    landing.ingest_prescribing_months(spark, search_path, store.root)
    geography.ingest_deprivation(spark, search_path, store.root)
    geography.crosswalk_deprivation(spark, search_path, store.root)

    practices = deprivation.practice_deprivation(spark, search_path).toPandas()

    ingested_prescribing = run_named_query(
        data_dir, "ingest_prescribing_months"
    ).to_pandas()
    ingested_ranks = run_named_query(data_dir, "ingest_deprivation").to_pandas()
    assert set(practices.organisation_code) == set(
        ingested_prescribing.practice_code.dropna()
    )
    assert set() < set(practices.imd19.dropna()) <= set(ingested_ranks.imd19)


def test_extend_deprivation_coverage_is_idempotent(spark, store):
    data_dir = get_test_data_dir("sf0.01")
    search_path = f"{store.root},{data_dir}"
    first_run_df = deprivation.extend_deprivation_coverage(
        spark, search_path, store.root
    )
    snapshot = {name: to_sorted_tuples(store.read(name)) for name in store.names()}

    second_run_df = deprivation.extend_deprivation_coverage(
        spark, search_path, store.root
    )

    after_columns = ["imd19_after", "quintile_after"]
    assert (
        first_run_df.where("imd19_before IS NULL AND imd19_after IS NOT NULL").count()
        > 0
    )
    assert_rows_equal(
        second_run_df,
        first_run_df.select("organisation_code", *after_columns, *after_columns),
    )
    assert {
        name: to_sorted_tuples(store.read(name)) for name in store.names()
    } == snapshot
