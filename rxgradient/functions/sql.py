"""Conversions between Python values, Spark SQL strings and columns."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def quote(text: str) -> str:
    """Escape and quote ``text`` as a Spark SQL string literal."""
    escaped = text.replace("\\", "\\\\").replace("'", "\\'").replace("${", "$\\{")
    return f"'{escaped}'"


def quote_identifier(name: str) -> str:
    """Quote an arbitrary column name as a Spark SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def named_exprs(**expressions: str) -> list[Column]:
    """Build aliased columns for ``select`` or ``agg`` from ``name="expression"`` arguments."""
    return [
        F.expr(f"{sql} AS {quote_identifier(name)}")
        for name, sql in expressions.items()
    ]


def eval_once(**expressions: str) -> str:
    """Build ``selectExpr`` columns that are evaluated once per row, regardless of downstream use.

    Predicate pushdown inlines a projection's expressions into the filter, which would re-parse a
    whole file for every reference. Wrapping the expressions in a generator blocks that pushdown.
    """
    fields = ", ".join(
        f"{sql} AS {quote_identifier(name)}" for name, sql in expressions.items()
    )
    return f"inline(array(struct({fields})))"
