"""Transformations from prescribing rows to the practice register, monthly totals and rates.

Every aggregation of the large table is partially aggregated before the shuffle, which limits skew
from high-volume practices. Lookups are only joined to the much smaller aggregated results.
"""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxgradient import schemas
from rxgradient.defaults import BOARD_COLUMN_MARKERS, REGION_TERMS
from rxgradient.functions.drugs import (
    CATEGORY_RULES,
    OTHER_CATEGORY,
    Rules,
    drug_category,
)
from rxgradient.functions.exact import divide_half_away, rate_per_thousand, whole
from rxgradient.functions.sql import quote_identifier, named_exprs, quote
from rxgradient.functions.text import (
    contains_any,
    month_key,
    extract_month,
    extract_year,
)

SUBSTANCE_COLUMN = "bnf_chemical_substance_code"
MONTHLY_KEY = ("year", "month", "practice_code", "drug_category")
MONTHLY_LABEL_COLUMNS = ("practice_name", "postcode", "icb_name", "icb_code")
MONTHLY_SUM_EXPRS = {
    "items": "sum(items)",
    "nic": "CAST(sum(nic) AS DECIMAL(28, 5))",
    "actual_cost": "CAST(sum(actual_cost) AS DECIMAL(28, 5))",
}

# Maps each string column of the practice register to its source column in the prescribing data.
REGISTER_LABEL_COLUMNS = {
    "name": "practice_name",
    "address_1": "address_1",
    "address_2": "address_2",
    "address_3": "address_3",
    "address_4": "address_4",
    "postcode": "postcode",
    "icb_name": "icb_name",
    "icb_code": "icb_code",
    "pco_name": "pco_name",
}

# List size estimates assume three months of data and 0.7 items per patient per month.
# A practice whose item counts are all null gets the default list size.
ASSUMED_MONTHS = 3
ITEMS_PER_PATIENT_MONTH = Fraction("0.7")
DEFAULT_LIST_SIZE = 6500

_PERIOD_EXPRS = {
    "year": extract_year("year_month"),
    "month": extract_month("year_month"),
}


def find_board_columns(
    df: DataFrame, markers: Sequence[str] = BOARD_COLUMN_MARKERS
) -> list[str]:
    """Return the column names that contain any of ``markers``, ignoring case."""
    return [
        name
        for name in df.columns
        if any(marker.lower() in name.lower() for marker in markers)
    ]


def filter_region(df: DataFrame, terms: Sequence[str] = REGION_TERMS) -> DataFrame:
    """Keep rows where a board column contains any of ``terms``; empty without board columns."""
    predicates = [
        contains_any(f"string({quote_identifier(name)})", terms)
        for name in find_board_columns(df)
    ]
    return df.filter(" OR ".join(predicates) or "false")


def with_month_key(df: DataFrame) -> DataFrame:
    """Add ``month_key``, the key under which each row's monthly resource is landed."""
    return df.withColumn("month_key", F.expr(month_key("resource_name")))


def with_period(df: DataFrame) -> DataFrame:
    """Derive ``year`` and ``month`` from ``year_month``, unless both columns already exist."""
    return (
        df
        if _PERIOD_EXPRS.keys() <= set(df.columns)
        else df.select("*", *named_exprs(**_PERIOD_EXPRS))
    )


def with_drug_category(df: DataFrame, rules: Rules = CATEGORY_RULES) -> DataFrame:
    """Add ``drug_category``, unless the column already exists."""
    if "drug_category" in df.columns:
        return df
    return df.withColumn(
        "drug_category", F.expr(drug_category(SUBSTANCE_COLUMN, rules))
    )


def filter_categories(
    df: DataFrame, categories: Sequence[str], rules: Rules = CATEGORY_RULES
) -> DataFrame:
    """Classify rows and keep those in the given drug categories.

    Rows are first filtered by code prefix, a predicate that can be pushed down to a Parquet scan.
    """
    if OTHER_CATEGORY not in categories:
        prefixes = [prefix for prefix, category in rules if category in categories]
        predicates = [
            f"startswith({SUBSTANCE_COLUMN}, {quote(prefix)})" for prefix in prefixes
        ]
        df = df.filter(" OR ".join(predicates) or "false")
    return with_drug_category(df, rules).filter(
        F.col("drug_category").isin(list(categories))
    )


def enrich(df: DataFrame, rules: Rules = CATEGORY_RULES) -> DataFrame:
    """Build the row-level table for analysts, adding period and category and dropping addresses."""
    return with_drug_category(with_period(df), rules).select(
        "year_month",
        "year",
        "month",
        "practice_code",
        *MONTHLY_LABEL_COLUMNS,
        SUBSTANCE_COLUMN,
        "bnf_chemical_substance",
        "bnf_chapter_plus_code",
        "drug_category",
        "items",
        "nic",
        "actual_cost",
        "quantity",
        "snomed_code",
    )


def aggregate_drug_volumes(df: DataFrame, rules: Rules = CATEGORY_RULES) -> DataFrame:
    """Return the category, row count and total items for each substance code."""
    volumes_df = df.groupBy(SUBSTANCE_COLUMN).agg(
        *named_exprs(row_count="count(*)", items="sum(items)")
    )
    classified_df = with_drug_category(volumes_df, rules)
    return classified_df.select(SUBSTANCE_COLUMN, "drug_category", "row_count", "items")


def build_practice_register(df: DataFrame) -> DataFrame:
    """Return one row per practice code, with its row count and the max of each label column."""
    return _aggregate_by_practice(
        df, REGISTER_LABEL_COLUMNS, "prescribing_rows", "count(*)"
    )


def build_practice_sizes(
    df: DataFrame, labels: Sequence[str] = ("postcode",)
) -> DataFrame:
    """Return selected :func:`build_practice_register` labels and ``est_list_size`` in one scan."""
    label_columns = {label: REGISTER_LABEL_COLUMNS[label] for label in labels}
    totals_df = _aggregate_by_practice(df, label_columns, "total_items", "sum(items)")
    size_expr = _list_size_expr("total_items")
    return totals_df.selectExpr(
        "* EXCEPT (total_items)", f"{size_expr} AS est_list_size"
    )


def aggregate_monthly_prescribing(df: DataFrame) -> DataFrame:
    """Aggregate items, costs and distinct substances per month, practice and category.

    Supports batch and streaming input. Substances are counted with ``collect_set``, whose size is
    bounded by the formulary's codes in one category regardless of the group's row count. A distinct
    count would shuffle nearly every row.
    """
    label_exprs = {label: f"max({label})" for label in MONTHLY_LABEL_COLUMNS}
    substance_count_expr = f"bigint(size(collect_set({SUBSTANCE_COLUMN})))"
    return (
        with_drug_category(with_period(df))
        .groupBy("practice_code", "drug_category", "month", "year")
        .agg(
            *named_exprs(
                **label_exprs,
                **MONTHLY_SUM_EXPRS,
                unique_substances=substance_count_expr,
            )
        )
        .select(*schemas.MONTHLY_PRESCRIBING.names)
    )


def estimate_list_sizes(df: DataFrame, months: int = ASSUMED_MONTHS) -> DataFrame:
    """Return each practice code's total items and the patient list size estimated from them."""
    totals_df = df.groupBy("practice_code").agg(*named_exprs(total_items="sum(items)"))
    return totals_df.withColumn(
        "est_list_size", F.expr(_list_size_expr("total_items", months))
    )


def compute_monthly_rates(
    monthly_df: DataFrame, list_sizes_df: DataFrame | None = None
) -> DataFrame:
    """Add ``est_list_size`` and ``items_per_1000`` to monthly totals.

    Unless ``list_sizes_df`` (``practice_code``, ``est_list_size``) is given, list sizes are
    estimated from the totals themselves, so a rate reflects the category's share of the practice's
    prescribing. For rates based on actual patient counts, see :func:`compute_registered_rates`.
    """
    if list_sizes_df is None:
        return with_rate(_with_estimated_list_size(monthly_df))
    sizes_df = list_sizes_df.select("practice_code", "est_list_size")
    joined_df = monthly_df.join(sizes_df, "practice_code", "left")
    return with_rate(joined_df.select(*monthly_df.columns, "est_list_size"))


def compute_prescribing_rates(df: DataFrame, months: int = ASSUMED_MONTHS) -> DataFrame:
    """Aggregate prescribing rows by month and apply :func:`compute_monthly_rates`.

    List sizes come from a second, two-column scan, which is cheaper than regrouping the wide totals.
    """
    return compute_monthly_rates(
        aggregate_monthly_prescribing(df), estimate_list_sizes(df, months)
    )


def compute_registered_rates(
    monthly_df: DataFrame,
    patient_counts_df: DataFrame,
    default_list_size: int = DEFAULT_LIST_SIZE,
) -> DataFrame:
    """Add ``count_id``, ``list_size`` and ``items_per_1000`` via an as-of join to patient counts.

    Each row uses the last published version of the practice's latest valid count up to its month,
    or the default list size if there is none. Counts are first deduplicated to one per practice
    and month, each effective until the next, so the join never fans out.
    """
    valid_df = patient_counts_df.filter("practice_code IS NOT NULL AND patients >= 0")
    latest_df = valid_df.groupBy(
        *named_exprs(counted="practice_code", since="struct(year, month)")
    ).agg(*named_exprs(final="max(struct(published_at, count_id, patients))"))
    intervals_df = latest_df.selectExpr(
        "*", "final.*", "lead(since) OVER (PARTITION BY counted ORDER BY since) AS till"
    )
    as_of_condition = """
        practice_code = counted AND year IS NOT NULL AND month IS NOT NULL
        AND since <= struct(year, month) AND (till IS NULL OR struct(year, month) < till)"""
    joined_df = monthly_df.join(intervals_df, F.expr(as_of_condition), "left").select(
        *monthly_df.columns,
        "count_id",
        *named_exprs(list_size=f"coalesce(patients, {default_list_size})"),
    )
    return joined_df.selectExpr(
        "*", f"{rate_per_thousand('items', 'bigint(list_size)')} AS items_per_1000"
    )


def count_distinct_months(df: DataFrame) -> int:
    """Count the distinct months in the prescribing data."""
    periods_df = with_period(df.select("year_month").distinct())
    return periods_df.select("year", "month").dropna().distinct().count()


def with_rate(df: DataFrame, default_list_size: int = DEFAULT_LIST_SIZE) -> DataFrame:
    """Default a null ``est_list_size`` and add ``items_per_1000``, exact to two decimal places."""
    rate_expr = rate_per_thousand("items", "bigint(est_list_size)")
    size_expr = (
        f"coalesce(double(est_list_size), {default_list_size}D) AS est_list_size"
    )
    filled_df = df.selectExpr("* EXCEPT (est_list_size)", size_expr)
    return filled_df.selectExpr("*", f"{rate_expr} AS items_per_1000")


def _with_estimated_list_size(monthly_df: DataFrame) -> DataFrame:
    # Window partitions stay small: even a high-volume practice has one row per month and category.
    with_total_df = monthly_df.selectExpr(
        "*", "sum(items) OVER (PARTITION BY practice_code) AS total"
    )
    size_expr = f"IF(practice_code IS NULL, NULL, {_list_size_expr('total')})"
    return with_total_df.selectExpr("* EXCEPT (total)", f"{size_expr} AS est_list_size")


def _list_size_expr(total_items: str, months: int = ASSUMED_MONTHS) -> str:
    items, patients = (months * ITEMS_PER_PATIENT_MONTH).as_integer_ratio()
    return divide_half_away(f"({whole(total_items)} * {patients})", str(items), 0)


def _aggregate_by_practice(
    df: DataFrame, labels: dict[str, str], name: str, measure_expr: str
) -> DataFrame:
    """Aggregate to one row per practice, with the max of each label and the measure as ``name``.

    ``max`` on strings needs a sort aggregate, so a hash aggregate first reduces the rows to their
    few distinct label combinations. The filter on ``copies`` drops no rows; it stops the optimiser
    from collapsing the two aggregations into one.
    """
    label_exprs = {label: f"max({source})" for label, source in labels.items()}
    return (
        df.filter("practice_code IS NOT NULL")
        .groupBy("practice_code", *labels.values())
        .agg(*named_exprs(measure=measure_expr, copies="count(*)"))
        .filter("copies > 0")
        .groupBy(*named_exprs(organisation_code="practice_code"))
        .agg(*named_exprs(**label_exprs, **{name: "sum(measure)"}))
    )
