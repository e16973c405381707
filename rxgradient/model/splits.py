"""Exact-size train/test splits and cross-validation folds, independent of partitioning and row order."""

import math
from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame

from rxgradient.errors import UnusableInputError
from rxgradient.functions.stats import ntile_bucket
from rxgradient.model.features import ROW_KEY
from rxgradient.operators.ranking import with_row_number

TEST_FRACTION = Fraction(1, 5)
NUM_FOLDS = 5
SEED = 42


def hold_out_rows(
    df: DataFrame,
    name: str = "is_test",
    fraction: Fraction = TEST_FRACTION,
    seed: int = SEED,
    key: Sequence[str] = ROW_KEY,
) -> DataFrame:
    """Flag the ``ceil(fraction * n)`` rows with the lowest seeded hash of ``key`` as the test set."""
    hashed_df = df.selectExpr("*", f"xxhash64({seed}L, {', '.join(key)}) AS draw")
    numbered_df, row_count = with_row_number(hashed_df, ["draw", *key])
    return numbered_df.selectExpr(
        "* EXCEPT (draw, position)",
        f"position <= {math.ceil(fraction * row_count)} AS {name}",
    )


def hold_out_practices(
    df: DataFrame,
    name: str = "is_test",
    fraction: Fraction = TEST_FRACTION,
    seed: int = SEED,
) -> DataFrame:
    """Flag all rows of exactly ``ceil(fraction * m)`` of the ``m`` practices as the test set.

    An IMD rank almost uniquely identifies a practice, so only this grouped split measures how a
    model generalises to unseen practices.
    """
    practices_df = df.select("practice_code").distinct()
    flags_df = hold_out_rows(practices_df, name, fraction, seed, key=["practice_code"])
    return df.join(flags_df, "practice_code")


def with_folds(df: DataFrame, num_folds: int = NUM_FOLDS) -> DataFrame:
    """Add a ``fold`` column of contiguous, unshuffled folds ordered by month and practice."""
    numbered_df, row_count = with_row_number(df, ROW_KEY)
    require_min_rows(row_count, num_folds)
    return numbered_df.selectExpr(
        "* EXCEPT (position)",
        f"{ntile_bucket('position', row_count, num_folds)} AS fold",
    )


def require_min_rows(row_count: int, num_folds: int = NUM_FOLDS) -> None:
    """Raise ``UnusableInputError`` if there are fewer rows than folds."""
    if row_count < num_folds:
        raise UnusableInputError(
            f"Too few training rows: {row_count} cannot fill {num_folds} folds."
        )
