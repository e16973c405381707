"""Global row numbers and ranks that avoid shuffling the table into a single partition."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rxgradient.functions.sql import named_exprs
from rxgradient.functions.stats import ntile_bucket
from rxgradient.operators.joins import join_null_safe
from rxgradient.runtime import materialize

# Values are ranked in log-scale buckets, each about 0.1% of the value's magnitude wide.
_BUCKETS_PER_LOG_UNIT = 1024


def with_row_number(
    df: DataFrame, order_by: Sequence[str | Column]
) -> tuple[DataFrame, int]:
    """Add a 1-based ``position`` in ``order_by`` order; return the result and its row count.

    Range partitioning spreads rows evenly as long as ``order_by`` has no ties. The sorted rows are
    checkpointed to fix the partition boundaries, and only one count per partition is collected.
    """
    sorted_df = materialize(
        df.orderBy(*order_by).selectExpr(
            "*",
            "spark_partition_id() AS range_id",
            "monotonically_increasing_id() AS serial",
        )
    )
    partition_stats = (
        sorted_df.groupBy("range_id")
        .agg(*named_exprs(first="min(serial)", size="count(*)"))
        .collect()
    )

    offsets = [0] * (max((row.range_id for row in partition_stats), default=0) + 1)
    row_count = 0
    for partition_id, first_id, partition_size in sorted(partition_stats):
        offsets[partition_id] = row_count + 1 - first_id
        row_count += partition_size
    offset_expr = f"array({', '.join(f'{offset}L' for offset in offsets)})[range_id]"
    return (
        sorted_df.selectExpr(
            "* EXCEPT (range_id, serial)", f"serial + {offset_expr} AS position"
        ),
        row_count,
    )


def with_ntile(
    df: DataFrame, order_by: Sequence[str | Column], num_tiles: int, name: str
) -> DataFrame:
    """Add a distributed ``ntile``: consecutive 1-based buckets whose sizes differ by at most one."""
    numbered_df, row_count = with_row_number(df, order_by)
    return numbered_df.withColumn(
        name, F.expr(ntile_bucket("position", row_count, num_tiles))
    ).drop("position")


def with_average_ranks(
    df: DataFrame, rank_columns: Mapping[str, str], by: Sequence[str] = ()
) -> DataFrame:
    """Add per-group ranks from ``{output column: numeric column}``. Ties get their average rank."""
    df = materialize(df)
    ranked_df = df
    for name, column in rank_columns.items():
        ranked_df = join_null_safe(
            ranked_df, _rank_distinct_values(df, column, name, by), [*by, column]
        )
    return ranked_df


def _rank_distinct_values(
    df: DataFrame, column: str, name: str, by: Sequence[str]
) -> DataFrame:
    """Rank distinct values with a two-level cumulative count: within buckets, then across them.

    Ties are aggregated first, so neither a frequent value nor a large group causes window skew.
    """
    bucket_expr = (
        f"floor(signum({column}) * log1p(abs({column})) * {_BUCKETS_PER_LOG_UNIT})"
    )
    value_counts_df = (
        df.filter(f"{column} IS NOT NULL")
        .groupBy(*by, column)
        .agg(*named_exprs(ties="count(*)"))
        .withColumn("band", F.expr(bucket_expr))
    )
    partition_clause = f"PARTITION BY {', '.join(by)}" if by else ""
    bucket_offsets_df = (
        value_counts_df.groupBy(*by, "band")
        .agg(*named_exprs(size="sum(ties)"))
        .select(
            *by,
            "band",
            *named_exprs(
                before=f"sum(size) OVER ({partition_clause} ORDER BY band) - size"
            ),
        )
    )
    running_count_expr = (
        f"sum(ties) OVER (PARTITION BY {', '.join([*by, 'band'])} ORDER BY {column})"
    )
    joined_df = join_null_safe(
        value_counts_df.withColumn("within", F.expr(running_count_expr)),
        bucket_offsets_df,
        [*by, "band"],
    )
    return joined_df.select(
        *by, column, *named_exprs(**{name: "before + within - (ties - 1) / 2D"})
    )
