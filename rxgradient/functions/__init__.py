"""Scalar and aggregate expressions composed of Spark built-in functions.

Each builder takes and returns Spark SQL strings, so builders can be nested and used in ``where``,
``selectExpr``, ``spark.sql`` and :func:`rxgradient.functions.sql.named_exprs`.
"""
