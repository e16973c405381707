"""Data for the dashboard's four charts, computed from its published tables into a common schema."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxgradient import schemas
from rxgradient.defaults import FOCUS_CATEGORY
from rxgradient.functions.sql import quote
from rxgradient.operators import explorer, inequality, maps
from rxgradient.operators.facts import cohort, filter_facts


def map_panel(
    facts: DataFrame, boundaries: DataFrame, category: str, metric: str
) -> DataFrame:
    """Return each mapped area's value and colour class for one category and metric."""
    selection = [category], [metric]
    areas_df = boundaries.select("lsoa21cd", "lsoa21nm")
    layer_df = maps.build_map_layer(
        areas_df, maps.area_metrics(facts, *selection), *selection
    )
    return _select_panel_columns(
        layer_df,
        "map",
        item="lsoa21cd",
        label="lsoa21nm",
        value="metric_value",
        band="map_class",
    )


def gradient_panel(quintile_rates: DataFrame) -> DataFrame:
    """Return the mean antidepressant rate per deprivation quintile."""
    gradient_df = inequality.gradient(filter_facts(quintile_rates, FOCUS_CATEGORY))
    gradient_df = gradient_df.withColumn("drug_category", F.lit(FOCUS_CATEGORY))
    return _select_panel_columns(
        gradient_df, "gradient", item="label", value="avg_rate", band="imd_quintile"
    )


def trend_panel(facts: DataFrame, practices: DataFrame, name: str | None) -> DataFrame:
    """Return the monthly rates of the practice ``name`` resolves to, or no rows if it is unknown.

    The practice code is collected first so that the filter can be pushed down to the fact scan.
    """
    matches_df = practices.filter(F.col("name") == name)
    codes = [
        row.organisation_code
        for row in explorer.resolve_practice_names(matches_df).collect()
    ]
    trends_df = explorer.practice_trends(
        matches_df, facts.filter(F.col("practice_code").isin(codes))
    )
    return _select_panel_columns(
        trends_df, "trend", item="practice_code", label="name", value="items_per_1000"
    )


def scatter_panel(facts: DataFrame) -> DataFrame:
    """Return the monthly antidepressant rates of every practice with a deprivation rank."""
    return _select_panel_columns(
        filter_facts(cohort(facts), FOCUS_CATEGORY),
        "scatter",
        item="practice_code",
        label="practice_name",
        value="items_per_1000",
        band="imd_quintile",
    )


def _select_panel_columns(df: DataFrame, name: str, **column_map: str) -> DataFrame:
    """Project to the panel schema using ``column_map``, then same-named columns, then null."""
    column_map = (
        {column: column for column in df.columns} | column_map | {"panel": quote(name)}
    )
    return df.select(
        [
            F.expr(column_map.get(f.name, "NULL")).cast(f.dataType).alias(f.name)
            for f in schemas.PANELS
        ]
    )
