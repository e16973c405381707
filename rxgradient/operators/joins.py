"""Join and union helpers shared by lookups, group aggregations and reports."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Columns with a small, fixed set of values, so an aggregate grouped by them is bounded in size.
_LOW_CARDINALITY_KEYS = frozenset({"drug_category", "metric", "imd_quintile", "fold"})


def join_null_safe(
    df: DataFrame, summary_df: DataFrame, keys: Sequence[str] = (), how: str = "left"
) -> DataFrame:
    """Join ``df`` to ``summary_df``, which has one row per key, using null-safe equality.

    Null keys match each other. The null-safe comparison also forces a new shuffle directly below
    both sides of a large join, the plan shape adaptive query execution (AQE) needs to split a
    skewed key across tasks; a plain join onto an aggregate cannot be split. The summary is
    broadcast if all keys are low-cardinality, or otherwise if Spark finds it small at runtime.

    Without ``keys``, the summary must be a single row and is read as a scalar subquery.
    """
    if not keys:
        scalar_subquery = summary_df.selectExpr("struct(*)").scalar()
        return df.withColumn("summary", scalar_subquery).selectExpr(
            "* EXCEPT (summary)", "summary.*"
        )
    if _LOW_CARDINALITY_KEYS.issuperset(keys):
        summary_df = F.broadcast(summary_df)
    key_aliases = {key: f"summary_{key}" for key in keys}
    join_condition = F.expr(
        " AND ".join(f"{left} <=> {right}" for left, right in key_aliases.items())
    )
    joined_df = df.join(summary_df.withColumnsRenamed(key_aliases), join_condition, how)
    return joined_df.drop(*key_aliases.values())


def join_lookup(
    df: DataFrame, lookup_df: DataFrame, key: str, how: str = "left"
) -> DataFrame:
    """Join a lookup table like :func:`join_null_safe`, except that null keys never match."""
    return join_null_safe(df, lookup_df.filter(f"{key} IS NOT NULL"), [key], how)


def semi_join(df: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Return the rows whose ``key`` appears in ``keys_df``, which may contain duplicates."""
    return join_lookup(df, keys_df.select(key).distinct(), key, "left_semi")


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
