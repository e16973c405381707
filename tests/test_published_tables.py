"""Tests for dashboard queries and air quality replacement on published tables, using ``tests.worked``."""

import re
from functools import partial

import pytest

from rxgradient import schemas
from rxgradient.plans import dashboard, facts, stages
from rxgradient.sources.store import Store
from tests.support import assert_rows_equal, capture_executed_plans, to_sorted_tuples
from tests.worked import write_example_inputs


@pytest.fixture(scope="module")
def inputs(tmp_path_factory) -> str:
    return write_example_inputs(tmp_path_factory.mktemp("worked"))


@pytest.fixture(scope="module")
def published(spark, inputs, tmp_path_factory) -> Store:
    store = Store(spark, str(tmp_path_factory.mktemp("published")))
    dashboard.publish_dashboard_tables(spark, inputs, store.root)
    return store


def test_dashboard_query_returns_four_panels(spark, published):
    panels_df = dashboard.dashboard_panels(
        spark, published.root, "respiratory", "mean_no2", "Elm"
    )
    panels = {}
    for panel, *row in to_sorted_tuples(panels_df):
        panels.setdefault(panel, []).append(tuple(row))

    assert panels["map"] == [
        ("respiratory", "N1", None, None, "Ward 1", 10, 1, None),
        ("respiratory", "N2", None, None, "Ward 2", 16.67, 6, None),
        ("respiratory", "N3", None, None, "Ward 3", 0, None, None),
    ]
    assert panels["trend"] == [
        ("antidepressants", "C", 2025, 1, "Elm", 30, None, None),
        ("other", "C", 2025, 1, "Elm", 2060, None, None),
        ("respiratory", "C", 2025, 2, "Elm", 10, None, None),
    ]
    assert panels["gradient"][0] == (
        "antidepressants",
        "Q1",
        None,
        None,
        "Q1",
        50.5,
        1,
        None,
    )
    assert panels["scatter"][-1] == (
        "antidepressants",
        "E",
        None,
        None,
        "ash",
        10,
        5,
        500,
    )
    assert (len(panels["gradient"]), len(panels["scatter"])) == (4, 7)


def test_filters_are_pushed_down_to_published_table_scans(spark, published):
    query_panels = partial(
        dashboard.dashboard_panels, spark, published.root, "diabetes", "imd19", "Elm"
    )
    plans = capture_executed_plans(spark, lambda: query_panels().collect())
    pushed_filters = " ".join(re.findall("PushedFilters: .*", plans))
    assert (
        "EqualTo(drug_category,diabetes)" in pushed_filters
        and "EqualTo(practice_code,C)" in pushed_filters
    )
    assert all(
        published.root in location for location in re.findall("Location: .*", plans)
    )


def test_unknown_practice_or_missing_table_empties_only_affected_panel(
    spark, published, store, caplog
):
    for name in (stages.FACTS, stages.PRACTICES, stages.QUINTILE_RATES):
        store.replace(name, published.read(name))
    panels_df = dashboard.dashboard_panels(spark, store.root, practice_name="elm")
    assert_rows_equal(
        panels_df.groupBy("panel").count(), [("gradient", 4), ("scatter", 7)]
    )
    assert "The map stays empty" in caplog.text


def test_replace_air_quality_updates_only_air_columns_without_mixing_sources(
    spark, inputs, published, store
):
    original_rows = to_sorted_tuples(
        store.replace(stages.FACTS, published.read(stages.FACTS))
    )

    def replace_and_check(**kwargs):
        updated_df = facts.replace_air_quality(spark, inputs, store.root, **kwargs)
        assert [row[:-4] for row in to_sorted_tuples(updated_df)] == [
            row[:-4] for row in original_rows
        ]
        return (
            updated_df.select("month", *schemas.AIR_COLUMNS.names)
            .dropna(subset="month")
            .distinct()
        )

    expected_synthetic = [(1, None, None, None, None), (2, 33, True, None, None)]
    assert_rows_equal(
        replace_and_check(stations=["X", "Y"], years=[2024]), expected_synthetic
    )
    reports = store.folder("reports")
    assert_rows_equal(reports.read("skipped_files"), [("Y_2024.csv", "html")])
    assert_rows_equal(reports.read("stations_without_files"), [("X",)])

    expected_measured = [(1, 10, False, 5, False), (2, 20, False, None, None)]
    assert_rows_equal(replace_and_check(stations=["X", "X", "Z"]), expected_measured)
    assert to_sorted_tuples(store.read(stages.FACTS)) == original_rows
