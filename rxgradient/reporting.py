"""Helpers for logging a job's summary counts and sample rows."""

import logging

from pyspark.sql import DataFrame, Row

log = logging.getLogger("rxgradient")

MAX_LOGGED_ROWS = 20


def report(title: str, df: DataFrame, level: int = logging.INFO) -> list[Row]:
    """Log up to ``MAX_LOGGED_ROWS`` rows of ``df``, one per line, and return those rows.

    The output is truncated, so write potentially large results to a table instead.
    """
    rows = df.take(MAX_LOGGED_ROWS + 1)
    for row in rows[:MAX_LOGGED_ROWS]:
        formatted_row = ", ".join(
            f"{name}={value!r}" for name, value in row.asDict().items()
        )
        log.log(level, "%s: %s", title, formatted_row)
    if len(rows) > MAX_LOGGED_ROWS:
        log.log(level, "%s: further rows are not logged", title)
    return rows[:MAX_LOGGED_ROWS]


def warn(title: str, df: DataFrame) -> list[Row]:
    """Call :func:`report` at WARNING level, for rows that need investigation."""
    return report(title, df, logging.WARNING)
