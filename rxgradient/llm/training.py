"""Shared training utilities for the small models: deterministic sampling and an Adam optimiser."""

from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

Weights = dict[str, np.ndarray]


def bounded_sample(
    docs_df: DataFrame, max_rows: int, max_bytes: int, seed: int
) -> DataFrame:
    """Sample the rows with the lowest ``text`` hashes, up to ``max_rows`` and ``max_bytes``.

    One pass over the text sizes finds the hash cutoff, so the full corpus text is never sorted or
    shuffled. Texts are deduplicated and never truncated; any larger than ``max_bytes`` are skipped.
    """
    text_bytes = F.coalesce(F.octet_length("text"), F.lit(0))
    text_hash = F.xxhash64(F.lit(seed), "text")
    hashed_df = docs_df.filter(text_bytes <= max_bytes).withColumn("draw", text_hash)
    candidates = (
        hashed_df.select("draw", text_bytes)
        .distinct()
        .orderBy("draw")
        .limit(max_rows)
        .collect()
    )
    sample_size = np.searchsorted(
        np.cumsum([row[1] for row in candidates]), max_bytes, "right"
    )
    sample_df = (
        hashed_df.filter(F.col("draw") <= candidates[sample_size - 1].draw)
        if candidates
        else hashed_df
    )
    return (
        sample_df.groupBy("draw")
        .agg(F.min(F.struct(*docs_df.columns)).alias("row"))
        .select("row.*")
    )


def minimise_with_adam(
    weights: Weights, gradient_fn: Callable[[], Weights], steps: int, rate: float
) -> None:
    """Update ``weights`` in place with Adam, decaying ``rate`` linearly over the last third of steps."""
    first_moment, second_moment = (
        {name: np.zeros_like(w) for name, w in weights.items()} for _ in range(2)
    )
    for step in range(1, steps + 1):
        step_size = rate * min(1.0, 3 * (1 - (step - 1) / steps))
        step_size *= (1 - 0.99**step) ** 0.5 / (1 - 0.9**step)
        for name, grad in gradient_fn().items():
            first_moment[name] += 0.1 * (grad - first_moment[name])
            second_moment[name] += 0.01 * (grad**2 - second_moment[name])
            weights[name] -= (
                step_size * first_moment[name] / (np.sqrt(second_moment[name]) + 1e-8)
            )


def sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)
