"""Statistical expressions with no built-in Spark equivalent."""


def correlation_p_value(r: str, n: str) -> str:
    """Compute a correlation's two-sided p-value (Student's t, ``n - 2`` degrees of freedom).

    This equals the regularised incomplete beta function of ``1 - r * r``, provided by Apache
    Commons Math, which is always on the Spark classpath.
    """
    beta = f"""java_method('org.apache.commons.math3.special.Beta', 'regularizedBeta',
                           1D - {r} * {r}, ({n} - 2) / 2D, 0.5D)"""
    return f"""
        CASE WHEN {n} < 3 OR {r} IS NULL THEN NULL
             WHEN abs({r}) >= 1 THEN 0D
             WHEN 1D - {r} * {r} = 1 THEN 1D
             ELSE CAST({beta} AS DOUBLE)
        END"""


def ntile_bucket(row_number: str, num_rows: int, num_buckets: int) -> str:
    """Compute the ``ntile`` bucket for a 1-based ``row_number``. Larger buckets come first."""
    bucket_size, num_large_buckets = divmod(num_rows, num_buckets)
    large_bucket_rows = num_large_buckets * (bucket_size + 1)
    return f"""
        CAST(IF({row_number} <= {large_bucket_rows},
                ({row_number} - 1) DIV {bucket_size + 1},
                {num_large_buckets} + ({row_number} - 1 - {large_bucket_rows}) DIV {max(bucket_size, 1)}) + 1 AS INT)"""
