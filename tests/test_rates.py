from decimal import Decimal

from rxgradient.operators import air, facts, prescribing
from tests.support import assert_rows_equal, make_df

COLUMNS = (
    "year_month",
    "practice_code",
    "bnf_chemical_substance_code",
    "items",
    "practice_name",
)


def make_prescribing_df(spark, *rows: tuple):
    records = [dict(zip(COLUMNS, row), nic=Decimal("0.1")) for row in rows]
    return make_df(spark, "prescribing", records)


def test_both_year_month_formats_aggregate_to_same_month(spark):
    df = make_prescribing_df(
        spark,
        ("202503", "P", "0403A", 1, "Old name"),
        ("202503", "P", "0403A", 1, "Old name"),
        ("2025-03", "P", "0403A", None, "new name"),
        ("2025-03", "P", "0403B", 5, None),
        (None, None, None, None, None),
    )
    columns = (
        *prescribing.MONTHLY_KEY,
        "practice_name",
        "items",
        "nic",
        "unique_substances",
    )
    assert_rows_equal(
        prescribing.aggregate_monthly_prescribing(df).select(*columns),
        [
            (2025, 3, "P", "antidepressants", "new name", 7, Decimal("0.4"), 2),
            (None, None, None, "other", None, None, Decimal("0.1"), 0),
        ],
    )


def test_rates_handle_list_size_edge_cases(spark):
    df = make_prescribing_df(
        spark,
        ("202501", "usual", "0403", 10),
        ("202502", "usual", "02", 200),
        ("202501", "tiny", "02", 1),
        ("202501", "silent", "02", None),
        ("202501", None, "02", 13),
        ("202501", "tie", "0403", 1),
        ("202501", "tie", "02", 133),
        ("202501", "vast", "02", 21 * 10**14),
    )
    rates_df = prescribing.compute_monthly_rates(
        prescribing.aggregate_monthly_prescribing(df)
    )
    assert_rows_equal(
        rates_df.select("practice_code", "est_list_size", "items_per_1000"),
        [
            ("usual", 100.0, 100.0),
            ("usual", 100.0, 2000.0),
            ("tiny", 0.0, None),
            ("silent", 6500.0, None),
            (None, 6500.0, 2.0),
            ("tie", 64.0, 15.63),
            ("tie", 64.0, 2078.13),
            ("vast", 1e15, 2100.0),
        ],
    )


def test_registered_list_sizes_override_estimates(spark):
    df = make_prescribing_df(spark, ("202501", "P", "02", 13), ("", "Q", "", 13))
    monthly_df = prescribing.aggregate_monthly_prescribing(df)
    list_sizes_df = make_df(
        spark, "practice_code STRING, est_list_size INT", [("P", 1000)]
    )
    rates_df = prescribing.compute_monthly_rates(monthly_df, list_sizes_df)
    assert_rows_equal(
        rates_df.select("practice_code", "items_per_1000"), [("P", 13.0), ("Q", 2.0)]
    )


def test_list_size_uses_default_when_no_month_is_valid(spark):
    df = make_prescribing_df(spark, ("pending", "P", "02", 13))
    assert prescribing.count_distinct_months(df) == 0
    rates_df = prescribing.compute_prescribing_rates(df, months=0)
    columns = (*prescribing.MONTHLY_KEY, "items", "est_list_size", "items_per_1000")
    assert_rows_equal(
        rates_df.select(*columns),
        [(None, None, "P", "cardiovascular", 13, 6500.0, 2.0)],
    )


def test_custom_drug_rules_apply_to_monthly_totals(spark):
    df = make_prescribing_df(
        spark, ("202501", "P", "0403", 1), ("202501", "P", "0402", 2)
    )
    classified_df = prescribing.with_drug_category(df, [("04", "nervous_system")])
    totals_df = prescribing.aggregate_monthly_prescribing(classified_df)
    assert_rows_equal(
        totals_df.select("drug_category", "items"), [("nervous_system", 3)]
    )


def test_category_filter_respects_rule_precedence(spark):
    df = make_prescribing_df(
        spark, *((None, "P", code) for code in ("0601A", "0602A", "0410A", None))
    )
    code_col = "bnf_chemical_substance_code"
    assert_rows_equal(
        prescribing.filter_categories(df, ["endocrine"]).select(code_col), [("0602A",)]
    )
    assert_rows_equal(
        prescribing.filter_categories(df, ["other"]).select(code_col),
        [("0410A",), (None,)],
    )


def test_region_filter_searches_all_board_columns(spark):
    schema = "`Lead.Commissioner` STRING, icb_id INT, town STRING"
    df = make_df(
        spark, schema, [("x QNC", None, "a"), (None, 17, "b"), ("x", 2, "qnc")]
    )
    assert_rows_equal(
        prescribing.filter_region(df, ["qnc", "17"]).select("town"), [("a",), ("b",)]
    )
    assert prescribing.filter_region(df.select("town")).count() == 0


def test_air_fallback_is_used_only_when_no_measurements_exist(spark):
    fallback_rows = [("F", "NO2", 2025, 1, 1.0), ("G", "NO2", 2025, 1, 2.5)]
    fallback_df = make_df(spark, "air_fallback", fallback_rows)
    measured_df = make_df(spark, "air_fallback", [("R", "PM25", 2025, 2, 9.0)])
    measured_df = measured_df.withColumnRenamed("concentration", "mean_concentration")

    measured_means_df = air.aggregate_air_by_month(
        air.with_fallback(measured_df, fallback_df)
    )
    assert_rows_equal(measured_means_df, [(2025, 2, None, None, 9.0, False)])
    fallback_means_df = air.aggregate_air_by_month(
        air.with_fallback(measured_df.filter("month = 1"), fallback_df)
    )
    assert_rows_equal(fallback_means_df, [(2025, 1, 1.75, True, None, None)])


def test_filter_facts_accepts_any_combination_of_keys(spark):
    schema = "drug_category STRING, imd_quintile INT, practice_code STRING"
    df = make_df(spark, schema, [("a", 1, "P"), ("a", 2, "Q"), ("b", 1, "P")])
    assert_rows_equal(facts.filter_facts(df, category="a", quintile=1), [("a", 1, "P")])
    assert facts.filter_facts(df, practice="P").count() == 2
