import random
import statistics

import pandas as pd
import pytest

from rxgradient.operators import (
    correlation,
    inequality,
    maps,
    outliers,
    quality,
    ranking,
)
from rxgradient.operators.findings import list_size_sensitivity
from tests.support import assert_rows_equal, make_df

COHORT_SCHEMA = """practice_code STRING, items_per_1000 DOUBLE, imd_quintile INT, practice_name STRING,
    drug_category STRING, imd19 INT"""


def cohort(spark, rates):
    rows = [(f"P{n}", rate, 1, "name", "any", 1) for n, rate in enumerate(rates)]
    return make_df(spark, COHORT_SCHEMA, rows)


def test_row_numbers_are_consecutive_across_partitions(spark, many_partitions):
    words = [f"{letter}{number}" for letter in "aZé😀￿" for number in range(40)]
    random.Random(0).shuffle(words)
    numbered_df, row_count = ranking.with_row_number(
        make_df(spark, "word STRING", zip(words)), ["word"]
    )
    assert row_count == 200
    assert_rows_equal(
        numbered_df,
        [(word, row_number) for row_number, word in enumerate(sorted(words), start=1)],
    )


@pytest.mark.parametrize("size", [0, 3, 23])
def test_with_ntile_matches_builtin_ntile(spark, many_partitions, size):
    df = spark.range(size)
    expected_df = df.selectExpr("id", "ntile(5) OVER (ORDER BY id)")
    assert_rows_equal(ranking.with_ntile(df, ["id"], 5, "tile"), expected_df)


def test_average_ranks_match_pandas(spark, many_partitions):
    rng = random.Random(1)
    values = [
        0.0,
        7.0,
        7.0,
        7.0,
        -1e300,
        1e300,
        *(rng.uniform(-0.01, 0.01) for _ in range(80)),
    ]
    rows = [(rng.choice(["a", "b", None]), rng.choice(values)) for _ in range(600)]
    pandas_df = pd.DataFrame(rows, columns=["kind", "x"])
    expected_ranks = pandas_df.groupby("kind", dropna=False)["x"].rank()

    df = make_df(spark, "kind STRING, x DOUBLE", [*rows, ("a", None)])
    assert_rows_equal(
        ranking.with_average_ranks(df, {"place": "x"}, ["kind"]),
        [(*row, rank) for row, rank in zip(rows, expected_ranks)] + [("a", None, None)],
    )


def test_spearman_correlation_matches_known_values(spark):
    cases = {
        "plain": ([1, 2, 3, 4], [1, 3, 2, 4]),
        "ties": ([1, 2, 2, 4, 5, 6], [9, 7, 8, 7, 3, 1]),
        "perfect": ([1, 2, 3], [900, 50, 1]),
        "none": ([1, 2, 3], [1, 2, 1]),
        "constant": ([5, 5, 5], [1, 2, 3]),
        "two": ([1, 2], [1, 2]),
    }
    rows = [
        (name, x, float(y)) for name, samples in cases.items() for x, y in zip(*samples)
    ]
    means_df = make_df(spark, "drug_category STRING, imd19 INT, mean_rate DOUBLE", rows)
    assert_rows_equal(
        correlation.deprivation_correlation(means_df),
        [
            ("plain", 4, 0.8, 0.2, False, "unexpected"),
            ("ties", 6, -0.956, 0.0029, True, "expected"),
            ("perfect", 3, -1.0, 0.0, True, "expected"),
            ("none", 3, 0.0, 1.0, False, "unexpected"),
            ("constant", 3, None, None, None, None),
            ("two", 2, 1.0, None, None, "unexpected"),
        ],
    )


def test_ratios_use_unrounded_means_and_require_both_extreme_quintiles(spark):
    rates = {
        "tie": [(1, 0.25), (1, None), (5, 0.35), (3, 99.0)],
        "zero": [(1, 1.0), (5, 0.0)],
        "half": [(1, 1.0)],
    }
    rows = [
        ("P", rate, q, "", name, 1)
        for name, quintile_rates in rates.items()
        for q, rate in quintile_rates
    ]
    assert_rows_equal(
        inequality.inequality_ratios(make_df(spark, COHORT_SCHEMA, rows)),
        [("tie", 0.2, 0.4, 0.71), ("zero", 1.0, 0.0, None), ("half", 1.0, None, None)],
    )


def test_outliers_are_more_than_two_sample_stddevs_above_mean(spark):
    outliers_df = outliers.find_outlier_practices(
        cohort(spark, [0.0] * 5 + [6.0, None])
    )
    assert_rows_equal(
        outliers_df.select("practice_code", "z_score"), [("P5", 5 / 6**0.5)]
    )
    assert (
        outliers.find_outlier_practices(cohort(spark, [0.0] * 4 + [5.0])).count() == 0
    )
    assert (
        outliers.find_outlier_practices(cohort(spark, [6.0] * 9 + [0.0])).count() == 0
    )


def test_constant_rates_have_null_z_score(spark):
    flagged_df = outliers.flag_outliers(cohort(spark, [0.1] * 49))
    assert_rows_equal(
        flagged_df.select("z_score", "excluded").distinct(), [(None, False)]
    )


@pytest.mark.parametrize("size", [0, 1, 60])
def test_iterative_outlier_detection_matches_python_reference(spark, size):
    rng = random.Random(size)
    rates = [round(rng.lognormvariate(3, 1), 2) for _ in range(size)]
    rates += rates[5:10]
    remaining, excluded, iterations = dict(enumerate(rates)), {}, 0
    while len(set(remaining.values())) > 1:
        iterations += 1
        mean, stddev = statistics.mean(remaining.values()), statistics.stdev(
            remaining.values()
        )
        outlier_ids = [n for n, rate in remaining.items() if (rate - mean) / stddev > 2]
        if not outlier_ids:
            break
        excluded.update(
            {n: (iterations, (remaining.pop(n) - mean) / stddev) for n in outlier_ids}
        )

    assert size < 2 or iterations > 3
    assert_rows_equal(
        outliers.flag_outliers_iteratively(cohort(spark, rates)),
        [
            (f"P{n}", rate, *excluded.get(n, (None, None)))
            for n, rate in enumerate(rates)
        ],
    )


def test_trendlines_with_constant_values(spark):
    points_by_line = {
        "rising": [(1, 3), (2, 5), (3, 7), (4, None)],
        "flat": [(1, 0.1), (2, 0.1), (3, 0.1)],
        "upright": [(2, 1), (2, 5)],
    }
    rows = [(name, x, y) for name, points in points_by_line.items() for x, y in points]
    points_df = make_df(spark, "line STRING, x INT, y DOUBLE", rows)
    assert_rows_equal(
        correlation.fit_trendlines(points_df, "x", "y", ["line"]),
        [("rising", 3, 2.0, 1.0, 1.0), ("flat", 3, 0.0, 0.1, 1.0)]
        + [("upright", 2, None, None, None)],
    )


def test_map_class_range_includes_areas_without_boundaries(spark):
    value_by_area = {"a": 0.1, "b": 0.2, "c": 0.6, "d": None, "unmapped": 0.7}
    metric_rows = [("x", "spread", *entry) for entry in value_by_area.items()] + [
        ("x", "level", "a", 5.0)
    ]
    schema = "drug_category STRING, metric STRING, lsoa21cd STRING, metric_value DOUBLE"
    areas_df = make_df(spark, "lsoa21cd STRING, lsoa21nm STRING", zip("abcd"))

    layer_df = maps.build_map_layer(
        areas_df, make_df(spark, schema, metric_rows), ["x"], ["spread", "level"]
    )

    assert_rows_equal(
        layer_df.drop("drug_category", "lsoa21nm"),
        [("spread", "a", 0.1, True, 1), ("spread", "b", 0.2, True, 2)]
        + [("spread", "c", 0.6, True, 6), ("spread", "d", 0.0, False, None)]
        + [("level", "a", 5.0, True, 1)]
        + [("level", area, 0.0, False, None) for area in "bcd"],
    )


def test_approximate_distinct_counts_ignore_duplicates_and_order(spark):
    df = spark.range(100_000, numPartitions=1).selectExpr(
        "'QNC' AS icb_code",
        "'202501' AS year_month",
        "IF(id < 9, '', NULL) AS practice_code",
        "string(NULL) AS bnf_chemical_substance_code",
        "string(id) AS snomed_code",
    )
    base_coverage = quality.estimate_coverage(df).first()
    duplicated_coverage = quality.estimate_coverage(df.union(df).repartition(7)).first()

    assert (
        base_coverage[-3:]
        == duplicated_coverage[-3:]
        == (1, 0, pytest.approx(100_000, rel=0.03))
    )
    assert duplicated_coverage.row_count == 200_000


def test_list_size_sensitivity_counts_outliers_per_method_and_overlap(spark):
    rates = [(90.0, 90.0), (90.0, 1.0), (1.0, 90.0), (1.0, 90.0), *[(1.0, 1.0)] * 30]
    rows = [("diabetes", str(n), n, 3, *pair) for n, pair in enumerate(rates)]
    key_schema = (
        "drug_category STRING, practice_code STRING, imd19 INT, imd_quintile INT"
    )
    paired_df = make_df(
        spark, f"{key_schema}, estimated DOUBLE, registered DOUBLE", rows
    )
    sensitivity_df = list_size_sensitivity(paired_df)
    counts_df = sensitivity_df.select(
        "outliers_estimated", "outliers_registered", "outliers_both"
    )
    assert_rows_equal(counts_df, [(2, 3, 1)])
