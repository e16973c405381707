"""Helpers for building small test tables and comparing results regardless of row order."""

import datetime
import itertools
import json
import math
import os
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rxgradient import schemas, statements


def get_test_data_dir(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            "Set TEST_DATA_DIR to the folder that holds the sample tables."
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


def make_timestamp(day: int) -> datetime.datetime:
    return datetime.datetime(2026, 1, day, tzinfo=datetime.UTC)


def make_sensor_file(header: str, *lines: str) -> str:
    return "\n".join(
        ["Hourly data", "", "Provisional", "Site,Example", "UTC", header, *lines]
    )


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    original_conf = {name: spark.conf.get(name) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            spark.conf.set(name, value)


def capture_executed_plans(spark: SparkSession, action: Callable[[], object]) -> str:
    """Return the physical plans of all queries run by ``action``, including checkpoints and writes."""
    status_store = spark._jsparkSession.sharedState().statusStore()

    def run_marker_query() -> int:
        spark.range(1).collect()
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        return status_store.executionsList().last().executionId()

    start_id = run_marker_query()
    action()
    queries = (
        status_store.execution(execution_id)
        for execution_id in range(start_id + 1, run_marker_query())
    )
    return "\n".join(
        q.get().physicalPlanDescription() for q in queries if q.isDefined()
    )


def make_arrow_table(schema: StructType, rows: Iterable[Mapping | tuple]) -> pa.Table:
    """Build an Arrow table from tuples in schema order or from dicts. Missing columns are null."""
    records = [
        row if isinstance(row, Mapping) else dict(zip(schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def make_df(spark: SparkSession, schema: str | StructType, rows: Iterable) -> DataFrame:
    """Create a DataFrame. ``schema`` is an input table name, a DDL string or a ``StructType``."""
    if isinstance(schema, str):
        schema = schemas.INPUT_SCHEMAS.get(schema) or StructType.fromDDL(schema)
    return spark.createDataFrame(make_arrow_table(schema, rows), schema)


def write_inputs(data_dir: Path, **tables: Iterable) -> str:
    """Write all input tables to ``data_dir`` and return its path. Tables not given are empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name, schema in schemas.INPUT_SCHEMAS.items():
        pq.write_table(
            make_arrow_table(schema, tables.get(name, ())), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def run_sql(data_dir: str, sql: str) -> pa.Table:
    with duckdb.connect() as conn:
        conn.execute("SET TimeZone = 'UTC'")
        for table_path in Path(data_dir).glob("*.parquet"):
            conn.execute(f"CREATE VIEW {table_path.stem} AS FROM '{table_path}'")
        return conn.sql(sql).to_arrow_table()


def run_named_query(data_dir: str, name: str) -> pa.Table:
    """Run the query called ``name`` in DuckDB and return its result."""
    return run_sql(data_dir, statements.build_query(name))


def to_sorted_tuples(rows: DataFrame | pa.Table | Iterable) -> list[tuple]:
    """Return the rows as plain tuples in a deterministic order."""
    if isinstance(rows, DataFrame):
        rows = rows.toArrow()
    if isinstance(rows, pa.Table):
        rows = zip(
            *map(
                _normalize_column,
                rows.column_names,
                (c.to_pylist() for c in rows.columns),
            )
        )
    return sorted(map(tuple, rows), key=_row_sort_key)


def assert_rows_equal(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table | Iterable
) -> None:
    """Assert that rows match, including duplicates. Doubles use a tolerance, as summation order varies."""
    actual = to_sorted_tuples(actual)
    expected = to_sorted_tuples(expected)
    for ours, theirs in zip(actual, expected):
        assert len(ours) == len(theirs) and all(
            map(_values_match, ours, theirs)
        ), f"{ours} != {theirs}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_table_equal(actual: DataFrame | pa.Table, expected: pa.Table) -> None:
    """Assert that column names, column types and rows all match."""
    actual_table = actual.toArrow() if isinstance(actual, DataFrame) else actual
    actual_schema, expected_schema = (
        [(f.name, f.type) for f in table.schema] for table in (actual_table, expected)
    )
    assert actual_schema == expected_schema, f"{actual_schema} != {expected_schema}"
    assert_rows_equal(actual_table, expected)


def coalition_value(
    trees: Sequence[Sequence[Mapping]], coalition: Mapping[str, float]
) -> float:
    """Return the expected prediction given only the feature values in ``coalition``."""

    def expected_value(nodes: Mapping[int, Mapping], node_id: int) -> float:
        node = nodes[node_id]
        children = node["left_node"], node["right_node"]
        if node["feature"] is None:
            return node["leaf_value"]
        if node["feature"] in coalition:
            return expected_value(
                nodes, children[coalition[node["feature"]] > node["threshold"]]
            )
        return (
            sum(
                expected_value(nodes, child) * nodes[child]["cover"]
                for child in children
            )
            / node["cover"]
        )

    return sum(
        expected_value({node["node"]: node for node in tree}, 0) for tree in trees
    )


def brute_force_shapley(trees: Sequence, row: Mapping[str, float]) -> dict[str, float]:
    """Average each feature's marginal contribution to :func:`coalition_value` over all permutations."""
    shapley_values = dict.fromkeys(row, 0.0)
    for order in itertools.permutations(row):
        prefix_values = [
            coalition_value(trees, {name: row[name] for name in order[:n]})
            for n in range(len(row) + 1)
        ]
        for feature, (before, after) in zip(order, itertools.pairwise(prefix_values)):
            shapley_values[feature] += (after - before) / math.factorial(len(row))
    return shapley_values


def _normalize_column(column: str, values: list) -> list:
    if column != "geometry":
        return values
    geometries = (json.loads(text or "null", parse_int=float) for text in values)
    return [
        geometry and json.dumps(geometry, sort_keys=True) for geometry in geometries
    ]


def _values_match(ours, theirs) -> bool:
    if isinstance(ours, float) and isinstance(theirs, float):
        return math.isclose(ours, theirs, rel_tol=1e-9, abs_tol=1e-11)
    return ours == theirs


def _row_sort_key(row: tuple) -> list:
    rounded = [round(value, 6) if isinstance(value, float) else value for value in row]
    return [
        (value is None, repr(value) if isinstance(value, list) else value)
        for value in rounded
    ]
