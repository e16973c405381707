"""Tests for physical plan properties that affect performance on large tables."""

import re
from pathlib import Path

import pytest

from rxgradient.cli import discover_jobs
from rxgradient.operators import geography
from rxgradient.runtime import new_scratch_path
from rxgradient.sources import sensor_files
from rxgradient.sources.inputs import read_input
from tests.support import get_test_data_dir, capture_executed_plans, settings


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.fixture
def executed(spark):
    def run_job(job: str) -> str:
        return capture_executed_plans(
            spark,
            lambda: discover_jobs()[job](spark, get_test_data_dir("sf0.001")).collect(),
        )

    return run_job


@pytest.mark.parametrize(
    "job", ["read_prescribing_files", "backfill_months", "ingest_air_quality"]
)
def test_downloads_are_scanned_once(executed, job):
    assert len(re.findall(r"ReadSchema: .*\bcontent:", executed(job))) == 1


def test_monthly_facts_scan_prescribing_once_and_leave_no_staging_table(
    spark, executed
):
    scratch_dir = Path(new_scratch_path(spark, "probe").removeprefix("file:")).parent
    existing_paths = set(scratch_dir.glob("*"))
    plans = executed("build_monthly_facts")
    assert len(re.findall(r"Location: .*/prescribing\.parquet", plans)) == 1
    (store_dir,) = set(scratch_dir.glob("*")) - existing_paths
    assert [table_dir.name for table_dir in store_dir.iterdir()] == ["facts"]


def test_area_groups_use_no_python_udfs(executed):
    assert not re.search("Python|Pandas|Arrow", executed("crosswalk_area_groups"))


def test_prescribing_scan_prunes_unused_columns(spark, plan_of):
    plan = plan_of(
        discover_jobs()["inequality_ratios"](spark, get_test_data_dir("sf0.001"))
    )
    (read_schema,) = re.findall(r"ReadSchema: struct<(year_month.*)>", plan)
    columns = {column.partition(":")[0] for column in read_schema.split(",")}
    assert columns == {
        "year_month",
        "practice_code",
        "bnf_chemical_substance_code",
        "items",
    }


def test_single_category_filter_is_pushed_down(spark, plan_of):
    plan = plan_of(
        discover_jobs()["scatter_points"](spark, get_test_data_dir("sf0.001"))
    )
    assert re.search(
        r"PushedFilters: .*StringStartsWith\(bnf_chemical_substance_code,0403", plan
    )


def test_join_broadcasts_practices_instead_of_monthly_rows(spark, plan_of):
    plan = plan_of(
        discover_jobs()["inequality_ratios"](spark, get_test_data_dir("sf0.01"))
    )
    assert "BuildRight" in plan and "BuildLeft" not in plan


@pytest.mark.parametrize("job", ["practice_ranks", "area_map_layer", "model_features"])
def test_no_cross_joins_python_udfs_or_unpartitioned_windows(spark, plan_of, job):
    plan = plan_of(discover_jobs()[job](spark, get_test_data_dir("sf0.001")))
    assert not re.search("Cartesian|NestedLoop|Python|Pandas", plan)
    assert not re.search(r"windowspecdefinition\(\w+#\w+ (ASC|DESC)", plan)


def test_filter_on_parsed_column_does_not_repeat_parsing(spark, plan_of):
    audit_df = sensor_files.audit_files(
        read_input(spark, get_test_data_dir("sf0.001"), "sensor_files")
    )
    base_plan = plan_of(audit_df)
    filtered_plan = plan_of(audit_df.where("status != 'ok'"))
    assert filtered_plan.count("regexp_extract_all") == base_plan.count(
        "regexp_extract_all"
    )


def test_skewed_postcode_key_triggers_adaptive_skew_join(spark, plan_of):
    ids_df = spark.range(30_000, numPartitions=8)
    practices_df = ids_df.selectExpr(
        "md5(string(id))", "string(IF(id % 3 = 0, 0, id)) AS postcode"
    )
    directory_df = ids_df.selectExpr("string(id) AS pcds", "string(id) AS lsoa21cd")
    skew_join_conf = {
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "32k",
    }
    with settings(spark, skew_join_conf):
        located_df = geography.locate_practices(practices_df, directory_df)
        assert len(located_df.collect()) == 30_000
        plan = plan_of(located_df)
    assert "Broadcast" not in plan and "skew=true" in plan
