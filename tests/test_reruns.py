"""Tests for jobs that write to a store: idempotency, failure recovery and invalid input."""

import json
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from rxgradient import cli
from rxgradient.errors import JobError, MissingTableError, UnusableInputError
from rxgradient.functions import csv
from rxgradient.model.training import Boosting
from rxgradient.plans import dashboard, facts, geography, landing, runs, stages
from rxgradient.plans.study import Study
from rxgradient.sources.store import Store
from tests.support import (
    assert_rows_equal,
    assert_table_equal,
    get_test_data_dir,
    make_timestamp,
    run_named_query,
    to_sorted_tuples,
    write_inputs,
)
from tests.worked import write_example_inputs


def make_catalogue_responses(*names: str, success: bool = True) -> list[tuple]:
    resources = [{"name": name, "format": "CSV"} for name in names]
    return [
        (
            1,
            make_timestamp(1),
            json.dumps({"success": success, "result": {"resources": resources}}),
        )
    ]


def downloads(**content_by_month: bytes) -> list[tuple]:
    return [
        (n, name, make_timestamp(1), content)
        for n, (name, content) in enumerate(content_by_month.items())
    ]


def get_part_file_mtimes(directory: str) -> dict[Path, int]:
    return {path: path.stat().st_mtime_ns for path in Path(directory).rglob("part-*")}


def test_ingest_skips_landed_months_and_retries_empty_ones(
    spark, store, tmp_path, caplog
):
    responses = make_catalogue_responses("m1", "m2", "m3", "m4")
    in_region_csv = b"ICB_CODE,ITEMS,SETTING\nQNC,%d,GP"
    first_batch = downloads(
        m1=in_region_csv % 1,
        m2=in_region_csv % 2,
        m3=b"BOARD\nQNC",
        m4=b"ICB_CODE\nZZZ",
    )
    second_batch = downloads(m2=in_region_csv % 20, m3=in_region_csv % 3)

    def ingest(batch_name: str, files: list[tuple]):
        input_dir = write_inputs(
            tmp_path / batch_name,
            catalogue_responses=responses,
            prescribing_files=files,
        )
        raw_df = landing.ingest_prescribing_months(spark, input_dir, store.root)
        return raw_df.select("month_key", "items")

    assert_rows_equal(ingest("first", first_batch), [("m2", 2)])
    assert (
        "Nothing was landed for m3" in caplog.text
        and "Nothing was landed for m4" in caplog.text
    )
    landed_mtimes = get_part_file_mtimes(store.path("landed_months"))

    assert_rows_equal(ingest("second", second_batch), [("m2", 2), ("m3", 3)])
    assert (
        landed_mtimes.items()
        <= get_part_file_mtimes(store.path("landed_months")).items()
    )
    assert store.read(stages.RAW).first().other_columns == [("SETTING", "GP")]


def test_replacing_reissued_months_is_idempotent(spark, store, tmp_path):
    existing_rows = [
        {"resource_name": name, "items": 1} for name in ("old", "old", "quiet")
    ]
    files = downloads(old=b"ITEMS\n5", new=b"ITEMS\n7\n7", quiet=b"ITEMS\n")
    input_dir = write_inputs(
        tmp_path / "inputs", prescribing=existing_rows, prescribing_files=files
    )

    first_run_df = landing.replace_reissued_months(spark, input_dir, store.root).drop(
        "nic"
    )
    assert_rows_equal(
        first_run_df,
        [
            ("old", "replaced", 2, 1, 5),
            ("new", "added", 0, 2, 14),
            ("quiet", "kept", 1, 1, 1),
        ],
    )
    rerun_df = landing.replace_reissued_months(spark, input_dir, store.root)
    assert_rows_equal(
        rerun_df.select("resource_name", "items"),
        [("old", 5), ("new", 14), ("quiet", 1)],
    )


def test_postcode_upsert_is_idempotent(spark, store, tmp_path):
    updates = [("a1", "old"), ("a1 ", "new"), ("B1", "found")]
    updates += [("C1", None), ("D1", "N"), (" ", "N")]
    features = [
        {"attributes": {"pcds": postcode, "lsoa21cd": area}}
        for postcode, area in updates
    ]
    input_dir = write_inputs(
        tmp_path / "inputs",
        postcode_directory=[
            ("A1", "old"),
            ("B1", None),
            ("c1", "N2"),
            ("C1", "N1"),
            (None, "N"),
        ],
        lookup_pages=[
            (1, "postcode", make_timestamp(1), json.dumps({"features": features}))
        ],
    )
    expected = [("A1", "new", "updated"), ("B1", "found", "updated")]
    expected += [("C1", "N1", "unchanged"), ("D1", "N", "inserted")]

    assert_rows_equal(
        geography.refresh_postcode_directory(spark, input_dir, store.root), expected
    )
    assert_rows_equal(
        geography.refresh_postcode_directory(spark, input_dir, store.root),
        [(postcode, area, "unchanged") for postcode, area, _ in expected],
    )


@pytest.mark.parametrize(
    ("job", "message"),
    [
        (landing.ingest_prescribing_months, "No catalogue response"),
        (geography.ingest_deprivation, "service is busy"),
        (geography.ingest_boundaries, "no areas"),
        (facts.build_monthly_facts, "postcode directory"),
    ],
)
def test_unusable_input_fails_before_writing_any_table(
    spark, store, tmp_path, job, message
):
    input_dir = write_inputs(
        tmp_path / "inputs",
        catalogue_responses=make_catalogue_responses("m1", success=False),
        lookup_pages=[
            (
                1,
                "deprivation",
                make_timestamp(1),
                '{"error": {"message": "service is busy"}}',
            )
        ],
        prescribing=[{"practice_code": "P", "postcode": "QA1 1AA"}],
        postcode_directory=[("QB2 2BB", "N")],
    )
    with pytest.raises(UnusableInputError, match=message):
        job(spark, input_dir, store.root)
    assert store.names() == []


def test_interrupted_upsert_preserves_earlier_upserts(
    spark, store, tmp_path, monkeypatch
):
    def upsert_postcode(postcode: str):
        page = json.dumps(
            {"features": [{"attributes": {"pcds": postcode, "lsoa21cd": "N"}}]}
        )
        input_dir = write_inputs(
            tmp_path / postcode, lookup_pages=[(1, "postcode", make_timestamp(1), page)]
        )
        return geography.refresh_postcode_directory(
            spark, input_dir, store.root
        ).select("postcode")

    def inject_failure(df):
        return df.withColumn(
            "pcds", F.raise_error("stopped for the test").cast("string")
        )

    upsert_postcode("A1")
    with pytest.raises(Exception, match="stopped for the test"):
        store.revise(
            "postcode_directory", inject_failure(store.read("postcode_directory"))
        )
    original_write = Store.write
    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="stopped for the test"
    ):
        patch.setattr(
            Store,
            "write",
            lambda self, name, df: original_write(self, name, inject_failure(df)),
        )
        upsert_postcode("B1")

    assert_rows_equal(upsert_postcode("C1"), [("A1",), ("B1",), ("C1",)])


def test_backfill_rerun_does_not_decode_landed_months(
    spark, store, tmp_path, monkeypatch
):
    files = downloads(m1=b"ICB,ITEMS\nQNC,1", m2=b"ICB\nZZZ", m3=b"BOARD\nQNC")
    input_dir = write_inputs(tmp_path / "inputs", prescribing_files=files)
    expected = [("m1", "landed", 1, 1), ("m2", "no_matches", 0, None)]
    expected += [("m3", "no_filter_columns", 0, None)]
    assert_rows_equal(landing.backfill_months(spark, input_dir, store.root), expected)

    guarded_decode_expr = f"IF(resource_name = 'm1', raise_error('decoded again'), {csv.decoded('content')})"
    monkeypatch.setattr(csv, "decoded", lambda content: guarded_decode_expr)
    assert_rows_equal(landing.backfill_months(spark, input_dir, store.root), expected)


def test_all_failed_responses_and_pages_are_written_to_reports(spark, store, tmp_path):
    bodies = list(enumerate(json.dumps({"error": f"failure {n}"}) for n in range(30)))
    input_dir = write_inputs(
        tmp_path / "inputs",
        catalogue_responses=[(n, make_timestamp(1), body) for n, body in bodies],
        boundary_pages=[(n, make_timestamp(1), body) for n, body in bodies],
        lookup_pages=[(n, "postcode", make_timestamp(1), body) for n, body in bodies],
    )
    landing.latest_resources(spark, input_dir, store.root)
    geography.read_lookup_features(spark, input_dir, store.root)
    geography.read_boundaries(spark, input_dir, store.root)

    reports = store.folder("reports")
    assert len(reports.names()) == 3
    for name in reports.names():
        assert_rows_equal(
            reports.read(name).drop("status"), [(n, f"failure {n}") for n in range(30)]
        )


def test_stage_without_output_is_retried(spark, store, tmp_path, caplog):
    input_dir = write_example_inputs(tmp_path / "inputs")
    for _ in range(2):
        runs.regional_full_run(spark, input_dir, store.root, authorities=["L1"])
    assert caplog.text.count("No model was saved") == 2 and not store.exists(
        stages.MODEL
    )


def test_monthly_refresh_is_idempotent(spark, store):
    input_dir = get_test_data_dir("sf0.001")
    first_run_rows = to_sorted_tuples(
        runs.monthly_refresh(spark, input_dir, store.root)
    )
    landed_mtimes = get_part_file_mtimes(store.path("landed_months"))

    assert_rows_equal(
        runs.monthly_refresh(spark, input_dir, store.root), first_run_rows
    )
    assert get_part_file_mtimes(store.path("landed_months")) == landed_mtimes


def test_interrupted_run_resumes_without_repeating_stages(spark, store):
    input_dir = get_test_data_dir("sf0.01")
    boosting_params = Boosting(trees=5)

    class FailingRun(runs.RegionalRun):
        def final_facts(self):
            raise RuntimeError("stopped for the test")

    failing_run = FailingRun(Study(spark, input_dir), store, settings=boosting_params)
    with pytest.raises(MissingTableError, match=stages.RAW):
        failing_run.practices()
    with pytest.raises(RuntimeError, match="stopped"):
        failing_run.run()
    assert "median_imd19" in store.read(stages.FACTS).columns
    raw_mtimes = get_part_file_mtimes(store.path(stages.RAW))

    resumed_df = runs.regional_full_run(
        spark, input_dir, store.root, settings=boosting_params
    )

    assert_table_equal(resumed_df, run_named_query(input_dir, "regional_full_run"))
    assert get_part_file_mtimes(store.path(stages.RAW)) == raw_mtimes
    store.require(
        stages.QUINTILE_RATES, stages.OUTLIERS, stages.MODEL, stages.IMPORTANCE
    )
    with pytest.raises(JobError, match="other settings"):
        runs.regional_full_run(spark, input_dir, store.root, terms=["elsewhere"])


def test_published_tables_round_trip(spark, store):
    input_dir = get_test_data_dir("sf0.001")
    query_by_table = {
        stages.FACTS: "build_monthly_facts",
        stages.QUINTILE_RATES: "quintile_category_rates",
        stages.PRACTICES: "practice_dimension",
        stages.BOUNDARIES: "read_boundaries",
    }
    expected = {
        name: run_named_query(input_dir, query_name)
        for name, query_name in query_by_table.items()
    }

    summary_df = dashboard.publish_dashboard_tables(spark, input_dir, store.root)

    assert_rows_equal(
        summary_df, [(name, 0, *table.shape) for name, table in expected.items()]
    )
    for name, table in dashboard.load_tables(store).items():
        assert_table_equal(table, expected[name])


def test_cli_passes_options_and_reports_failures(spark, tmp_path, monkeypatch, caplog):
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    rows = [{"icb_code": code} for code in ("QNC", "ABC", "XYZ")]
    input_dir = write_inputs(tmp_path / "inputs", prescribing=rows)
    output_dir = str(tmp_path / "output")

    assert (
        cli.main(
            [
                "filter_region",
                input_dir,
                "--terms",
                "abc",
                "xyz",
                "--output",
                output_dir,
            ]
        )
        == 0
    )
    assert_rows_equal(
        spark.read.parquet(output_dir).select("icb_code"), [("ABC",), ("XYZ",)]
    )
    assert cli.main(["fit_rate_model", str(tmp_path), "--trees", "3"]) == 1
    assert "is missing" in caplog.text
