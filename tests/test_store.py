import csv
import json
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from rxgradient import schemas
from rxgradient.errors import MissingTableError
from rxgradient.runtime import get_scratch_root
from rxgradient.sources import exports
from rxgradient.sources.inputs import read_input
from rxgradient.sources.landing import MonthlyTable
from rxgradient.sources.store import Store
from tests.support import assert_rows_equal, make_df


def test_replace_overwrites_table_with_sorted_rows(spark, store, many_partitions):
    store.replace("numbers", spark.range(5))
    store.replace(
        "numbers", spark.range(50).selectExpr("id * 7 % 50 AS id"), order=["id"]
    )

    part_files = sorted(Path(store.path("numbers")).glob("part-*"))
    assert [
        n
        for part_file in part_files
        for n in pq.read_table(part_file)["id"].to_pylist()
    ] == list(range(50))
    assert store.names() == ["numbers"]


def test_replace_can_overwrite_its_source_table(spark, store):
    stored_df = store.replace("numbers", spark.range(3))
    assert_rows_equal(
        store.replace("numbers", stored_df.selectExpr("id + 1 AS id")),
        [(1,), (2,), (3,)],
    )


def test_missing_table_raises_with_table_name_or_reads_as_empty(
    spark, store, tmp_path, caplog
):
    Path(store.path("facts")).mkdir(parents=True)
    with pytest.raises(MissingTableError, match="facts"):
        store.read("facts")
    with pytest.raises(MissingTableError, match="prescribing"):
        read_input(spark, str(tmp_path), "prescribing")

    empty_df = store.read_or_empty("facts", schemas.FACTS)
    assert (empty_df.schema, empty_df.count()) == (schemas.FACTS, 0)
    assert "read as empty" in caplog.text


@pytest.mark.parametrize("name", ["", "..", "../other", "a/b", "_progress"])
def test_rejects_path_traversal_and_invalid_table_names(store, name):
    with pytest.raises(ValueError):
        store.path(name)


def test_default_store_root_is_unique_and_under_scratch_root(spark):
    first, second = Store(spark), Store(spark)
    assert first.root != second.root and first.root.startswith(get_scratch_root(spark))


def test_month_partitions_are_overwritten_independently(spark, store):
    schema = schemas.table(items=schemas.LONG, name=schemas.STRING)
    table = MonthlyTable(store, "months", schema, key="name")
    assert table.read().count() == 0

    table.write(make_df(spark, schema, [(1, "007"), (2, "a/b: 100% é*"), (3, "")]))
    assert table.write(make_df(spark, schema, [(4, "007"), (5, "007")])) == ["007"]
    assert table.add(make_df(spark, schema, [(6, ""), (7, "new")])) == ["new"]

    assert_rows_equal(
        table.read(), [(4, "007"), (5, "007"), (2, "a/b: 100% é*"), (3, ""), (7, "new")]
    )


def test_uncommitted_partition_is_ignored_until_rewritten(spark, store):
    schema = schemas.table(items=schemas.LONG, name=schemas.STRING)
    table = MonthlyTable(store, "months", schema, key="name")
    make_df(spark, schema, [(1, "half")]).write.partitionBy("name").parquet(table.path)

    table.write(make_df(spark, schema, [(2, "other")]))
    assert_rows_equal(table.read(), [(2, "other")])

    table.add(make_df(spark, schema, [(1, "half"), (3, "half")]))
    assert_rows_equal(table.read(), [(2, "other"), (1, "half"), (3, "half")])


def test_csv_export_round_trips_through_python_csv_reader(spark, store):
    names = [" padded\t", 'a, "b"', "two\nlines", "back\\slash", "é"]
    path = exports.export_csv(
        store, "names", make_df(spark, "n INT, name STRING", enumerate(names))
    )

    actual_names = []
    for part_file in Path(path).glob("part-*"):
        with part_file.open(newline="", encoding="utf-8") as csv_file:
            actual_names += [row["name"] for row in csv.DictReader(csv_file)]
    assert sorted(actual_names) == sorted(names)


def test_geojson_export_writes_one_valid_feature_per_line(spark, store):
    geometry = {"type": "Polygon", "coordinates": [[[0.5, 1]]]}
    schema = "lsoa21cd STRING, lsoa21nm STRING, metric_value DOUBLE, geometry STRING"
    areas = [
        ("A", 'the "old"\nward', 1.25, json.dumps(geometry, indent=2)),
        ("B", None, 0.0, None),
    ]
    exports.export_geojson(store, "map", make_df(spark, schema, areas))

    first, second = sorted(exports.read_geojson(store, "map").collect())
    assert first[:4] == ("A", 'the "old"\nward', 1.25, "Polygon")
    assert json.loads(first.feature)["geometry"] == geometry
    assert json.loads(second.feature) == {
        "type": "Feature",
        "properties": {"LSOA21CD": "B", "LSOA21NM": None, "metric_value": 0.0},
        "geometry": None,
    }
