"""Metric values and colour classes for the LSOA choropleth map."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxgradient.defaults import DASHBOARD_CATEGORIES, MAP_METRICS
from rxgradient.functions.exact import to_hundredths, round_near_ties_even
from rxgradient.functions.sql import named_exprs, quote
from rxgradient.operators.joins import join_null_safe
from rxgradient.runtime import materialize

NUM_MAP_CLASSES = 6

_LAYER_KEY = ["drug_category", "metric"]


def area_metrics(
    facts_df: DataFrame,
    categories: Sequence[str] = DASHBOARD_CATEGORIES,
    metrics: Sequence[str] = MAP_METRICS,
) -> DataFrame:
    """Average each metric over practice-months, per area and drug category."""
    return (
        facts_df.filter(F.col("drug_category").isin(list(categories)))
        .filter("lsoa21cd IS NOT NULL")
        .groupBy("drug_category", "lsoa21cd")
        .agg(*named_exprs(**{metric: f"avg({metric})" for metric in metrics}))
        .unpivot(["drug_category", "lsoa21cd"], list(metrics), "metric", "mean")
        .selectExpr(
            *_LAYER_KEY,
            "lsoa21cd",
            f"{round_near_ties_even('mean', 2)} AS metric_value",
        )
    )


def with_map_class(
    metrics_df: DataFrame, num_classes: int = NUM_MAP_CLASSES
) -> DataFrame:
    """Bin the non-null values of each category and metric into equal-width classes, from 1."""
    non_null_df = materialize(metrics_df.filter("metric_value IS NOT NULL"))
    value_expr = to_hundredths("metric_value")
    ranges_df = non_null_df.groupBy(*_LAYER_KEY).agg(
        *named_exprs(low=f"min({value_expr})", high=f"max({value_expr})")
    )
    bin_expr = (
        f"coalesce({num_classes} * ({value_expr} - low) DIV nullif(high - low, 0), 0)"
    )
    return join_null_safe(non_null_df, ranges_df, _LAYER_KEY).selectExpr(
        "* EXCEPT (low, high)",
        f"int(least({bin_expr} + 1, {num_classes})) AS map_class",
    )


def build_map_layer(
    areas_df: DataFrame,
    metrics_df: DataFrame,
    categories: Sequence[str] = DASHBOARD_CATEGORIES,
    metrics: Sequence[str] = MAP_METRICS,
) -> DataFrame:
    """Return one row per mapped area, category and metric, with its value and colour class."""
    layer_structs = ", ".join(
        f"struct({quote(category)} AS drug_category, {quote(metric)} AS metric)"
        for category in categories
        for metric in metrics
    )
    area_layers_df = areas_df.selectExpr(
        f"inline(array({layer_structs}))", "lsoa21cd", "lsoa21nm"
    )
    filled_df = fill_area_metrics(
        area_layers_df, with_map_class(metrics_df), [*_LAYER_KEY, "lsoa21cd"]
    )
    return filled_df.selectExpr("* EXCEPT (map_class)", "map_class")


def fill_area_metrics(
    areas_df: DataFrame, metrics_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Left join ``metric_value`` onto areas; missing values become 0 with ``has_data`` false."""
    return areas_df.join(metrics_df, list(keys), "left").selectExpr(
        "* EXCEPT (metric_value)",
        "coalesce(metric_value, 0D) AS metric_value",
        "metric_value IS NOT NULL AS has_data",
    )
