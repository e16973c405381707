"""Tests for the source readers. All inputs, including the malformed ones, are synthetic."""

import datetime
import json
import random
from decimal import Decimal

import pytest
from pyspark.errors import SparkRuntimeException

from rxgradient.functions import csv
from rxgradient.functions.json import is_json_object
from rxgradient.operators import air
from rxgradient.sources import (
    catalogue,
    folders,
    prescribing_files,
    sensor_files,
    service_pages,
)
from rxgradient.sources.csv_splits import read_records_with_header
from tests.support import (
    assert_rows_equal,
    make_timestamp,
    make_df,
    make_sensor_file,
    settings,
    to_sorted_tuples,
)


def make_csv_files_df(spark, *contents: bytes):
    rows = [
        (file_id, "RX 2025-01", make_timestamp(1), content)
        for file_id, content in enumerate(contents)
    ]
    return make_df(spark, "prescribing_files", rows)


def test_columns_are_matched_by_name_in_each_file(spark):
    files_df = make_csv_files_df(
        spark,
        b"\xef\xbb\xbfPRACTICE_CODE,ITEMS,NIC,SETTING\r\n"
        b'007,3,1.5,GP\r\n\r\n" a,""b""\n",withheld\r\n',
        b"nic,practice_code,Practice_Code,items\n2,\xffP,second,4.5,surplus\n,,,",
        b"",
        b"PRACTICE_CODE,ITEMS\n",
    )
    parsed_df = prescribing_files.cast_to_schema(
        prescribing_files.parse_file_records(files_df)
    )
    other_columns_expr = "array_join(transform(other_columns, c -> c.name || '=' || coalesce(c.value, '')), ';')"
    assert_rows_equal(
        parsed_df.selectExpr(
            "file_id", "practice_code", "items", "nic", "postcode", other_columns_expr
        ),
        [
            (0, "007", 3, Decimal("1.5"), None, "SETTING=GP"),
            (0, ' a,"b"\n', None, None, None, "SETTING="),
            (1, "�P", None, Decimal(2), None, "Practice_Code=second"),
            (1, None, None, None, None, "Practice_Code="),
        ],
    )


def test_region_filter_uses_only_board_columns(spark):
    files_df = make_csv_files_df(
        spark,
        b"Lead_Commissioner,icb_code,ADDRESS_1\n"
        b"North STAFFORDSHIRE,X,\n,zqnc7\nA,B,Staffordshire\nA",
        b"BOARD\nQNC",
        b"",
    )
    assert_rows_equal(
        prescribing_files.describe_file_layouts(files_df).drop("resource_name"),
        [
            (0, 3, "Lead_Commissioner|icb_code", 4, 2),
            (1, 1, "", 1, 0),
            (2, 0, "", 0, 0),
        ],
    )
    assert_rows_equal(
        prescribing_files.parse_regional_rows(files_df).select("icb_code"),
        [("X",), ("zqnc7",)],
    )


def test_file_parsed_in_multiple_batches_keeps_all_records(spark, monkeypatch):
    monkeypatch.setattr(prescribing_files, "RECORDS_PER_RUN", 7)
    records = b"".join(b'%d,"Q\nQNC"\n' % i for i in range(99))
    files_df = make_csv_files_df(spark, b"ITEMS,ICB\n" + records, b"ITEMS,ICB\n99,QNC")

    parsed_df = prescribing_files.parse_regional_rows(files_df)

    assert_rows_equal(parsed_df.select("items"), zip(range(100)))
    layouts_df = prescribing_files.describe_file_layouts(files_df)
    assert_rows_equal(
        layouts_df.select("records", "matched_records"), [(99, 99), (1, 1)]
    )


def test_folder_reader_matches_whole_file_parser(spark, tmp_path):
    contents = {
        "RX 2025-01": (
            b'\xef\xbb\xbfICB_CODE,ITEMS,PRACTICE_NAME\nQNC,1," a,""b""\n\\"\nZZZ,2,\xff\n'
        ),
        "RX 2025-02": b"items,setting,icb_code\r\n3,GP,qnc\r\n4\r\n",
        "RX 2025-03": b"",
    }
    for name, content in contents.items():
        (tmp_path / name).mkdir()
        (tmp_path / name / "part.csv").write_bytes(content)

    whole_file_df = prescribing_files.parse_file_records(
        folders.prescribing_files(spark, str(tmp_path))
    )
    folder_df = prescribing_files.read_folder_records(
        spark, str(tmp_path), list(contents)
    )

    expected = to_sorted_tuples(
        prescribing_files.cast_to_schema(whole_file_df).drop("file_id")
    )
    assert len(expected) == 4
    assert_rows_equal(
        prescribing_files.cast_to_schema(folder_df).drop("file_id"), expected
    )


@pytest.mark.parametrize("split_bytes", [37, 700, 1 << 20])
def test_records_are_independent_of_split_boundaries(spark, tmp_path, split_bytes):
    rng = random.Random(split_bytes)
    fields = [b"", b"plain", b'5" pipe', b'"a,\n"', b'"\r\n\n""b"",""\n,"x']
    fields += [b'""', b"\xff", "é".encode()]

    def make_content(prefix: bytes, suffix: bytes) -> bytes:
        lines = (
            b",".join(rng.choices(fields, k=3))
            for _ in range(min(split_bytes // 4, 150))
        )
        line_breaks = [b"\n", b"\r\n", b"\n \n"]
        return (
            prefix + b"".join(line + rng.choice(line_breaks) for line in lines) + suffix
        )

    suffixes = b"", b"bare", b'x,"cut', b'x,"cut\n'
    contents = [
        make_content(prefix, suffix)
        for prefix in (b"\n", b"\xef\xbb\xbf")
        for suffix in suffixes
    ]
    for i, content in enumerate([*contents, b"", b"header,only"]):
        (tmp_path / f"{i}.csv").write_bytes(content)

    with settings(spark, {"spark.sql.files.maxPartitionBytes": str(split_bytes)}):
        actual_df = read_records_with_header(
            spark, [str(tmp_path)], chunk_bytes=150
        ).drop("path")

    contents_df = make_df(spark, "content BINARY", zip(contents))
    whole_file_df = contents_df.selectExpr(csv.records(csv.decoded("content")))
    assert_rows_equal(
        actual_df,
        [
            (lines[0], line)
            for (lines,) in whole_file_df.collect()
            for line in lines[1:]
        ],
    )


def test_field_too_long_to_split_raises_error(spark, tmp_path):
    (tmp_path / "long.csv").write_text('ICB\n"' + "line\n" * 500 + '"\nQNC\n')
    small_splits = settings(spark, {"spark.sql.files.maxPartitionBytes": "500"})
    with small_splits, pytest.raises(
        SparkRuntimeException, match="too long to be split"
    ):
        read_records_with_header(spark, [str(tmp_path)], chunk_bytes=100)


def test_is_json_object_matches_python_json_parser(spark):
    def parses_as_object(text: str) -> bool:
        try:
            return isinstance(json.loads(text), dict)
        except ValueError:
            return False

    body = json.dumps({"features": [{"a": '"]},', "b": [1.5, None]}], "seal": [1]})
    suffixes = [
        ',"x":1',
        ',"complete":true}<html>',
        ',{"seal":"1"}]',
        ",{}",
        *']}," \n<',
        "",
        "{}",
    ]
    texts = [
        body[:end] + suffix for end in range(len(body) + 1) for suffix in suffixes
    ] + [f"[{body}]"]
    actual_df = make_df(spark, "body STRING", zip(texts)).selectExpr(
        "body", is_json_object("body")
    )
    assert_rows_equal(actual_df, [(text, parses_as_object(text)) for text in texts])


def test_selects_latest_csv_resources_from_successful_responses(spark):
    resources = [
        {"name": "RX 2025-01", "format": "CSV", "url": "one"},
        {"name": "RX 2025-03", "format": "csv", "url": "", "download_url": "mirror"},
        "not a resource",
        {"name": "RX 2025-04", "format": "ZIP", "url": "zipped"},
        {"name": "RX 2025-05", "format": "CSV ", "url": "padded"},
        {"name": "RX 2025-03", "format": "Csv"},
        {"format": "CSV", "url": "nameless"},
    ]
    body = json.dumps({"success": True, "result": {"resources": resources}})
    bodies = [
        body,
        body.replace("true", "false"),
        body.replace("true", '"true"'),
        body[:-1],
        None,
    ]
    response_rows = [(n, make_timestamp(n + 1), text) for n, text in enumerate(bodies)]
    responses_df = make_df(spark, "catalogue_responses", response_rows)

    assert_rows_equal(
        catalogue.get_latest_resources(responses_df),
        [
            (0, 1, "RX 2025-03", "mirror", "RX_2025_03"),
            (0, 2, "RX 2025-03", "", "RX_2025_03"),
            (0, 3, "RX 2025-01", "one", "RX_2025_01"),
        ],
    )
    assert_rows_equal(
        catalogue.get_failed_responses(responses_df).drop("error"),
        [
            (1, "unsuccessful"),
            (2, "unsuccessful"),
            (3, "unreadable"),
            (4, "unreadable"),
        ],
    )
    assert catalogue.get_latest_response(responses_df).first().response_id == 0


def test_lookup_parser_handles_malformed_pages_and_features(spark):
    features = [
        {
            "attributes": {
                "FID": 1,
                "IMD19": "12",
                "LSOA21CD": "upper",
                "lsoa21cd": "lower",
            }
        },
        {
            "attributes": {
                "FID": 1.5,
                "IMD19": 7,
                "lsoa21cd": "lower",
                "lsoa11cd": "ignored",
            }
        },
        {"attributes": {"FID": {"nested": [1]}, "IMD19": 2**40, "pcds": ' é"'}},
    ]
    bodies = [
        json.dumps({"features": features}),
        json.dumps(
            {"features": [3, None, features[1], {"attributes": [1]}], "error": "late"}
        ),
        json.dumps({"features": features})[:-1],
        '{"features": [], "error": {"code": 500}}',
        '{"features": {"attributes": {"FID": 1}}, "error": null}',
        '{"Features": [{}]}',
    ]
    pages_df = make_df(
        spark,
        "lookup_pages",
        [(n, "any", make_timestamp(1), body) for n, body in enumerate(bodies)],
    )
    columns = (
        "page_id",
        "position",
        "fid",
        "imd19",
        "lsoa11cd",
        "lsoa21cd",
        "postcode",
    )
    null_attributes = (None,) * 5

    assert_rows_equal(
        service_pages.parse_lookup_features(pages_df).select(*columns),
        [
            (0, 1, 1, None, None, "upper", None),
            (0, 2, None, 7, None, "lower", None),
            (0, 3, None, None, None, None, ' é"'),
            (1, 1, *null_attributes),
            (1, 2, *null_attributes),
            (1, 3, None, 7, None, "lower", None),
            (1, 4, *null_attributes),
        ],
    )
    assert_rows_equal(
        service_pages.with_page_status(pages_df).select(
            "page_id", "status", "features"
        ),
        [(0, "ok", 3), (1, "ok", 4), (2, "unreadable", 0), (3, "error", 0)]
        + [(4, "empty", 0), (5, "empty", 0)],
    )


def test_boundary_deduplication_keeps_latest_record_even_with_nulls(spark):
    polygon = {
        "coordinates": [[[0, 0], [1e-7, 0.1], [-39.69709, 25], [0, 0]]],
        "type": "Polygon",
    }

    def make_page(*areas) -> str:
        features = [
            {"properties": {"LSOA21CD": code, "LSOA21NM": name}, "geometry": geometry}
            for code, name, geometry in areas
        ]
        return json.dumps({"features": features}, indent=1)

    pages = [
        (
            9,
            make_timestamp(1),
            make_page(
                ("A", "oldest", polygon), ("B", "first", None), ("B", "last", polygon)
            ),
        ),
        (
            1,
            make_timestamp(2),
            make_page(("A", "lower page", polygon), (None, "no code", polygon)),
        ),
        (2, make_timestamp(2), make_page(("A", None, None))),
    ]
    pages = make_df(spark, "boundary_pages", pages)

    first, second = sorted(service_pages.parse_boundaries(pages).collect())
    assert first == ("A", None, None, None)
    assert (
        second[:3] == ("B", "last", "Polygon")
        and json.loads(second.geometry) == polygon
    )
    assert_rows_equal(
        service_pages.parse_area_names(pages), [("A", None), ("B", "last")]
    )


def test_sensor_file_audit_reports_each_failure_status(spark):
    contents = {
        "null": None,
        "blank_2025.csv": " \r\n\t\n",
        "page_2025.csv": "\n <!DOCTYPE html>" + "\n<p>a,b" * 9,
        "bare_2025.csv": make_sensor_file("Date,NO2"),
        "narrow_2025.csv": make_sensor_file('"Date,NO2"', "1,2"),
        "wide_2025.csv": make_sensor_file("Date,NO2", "01-01-2025,1", "02-01-2025,1,"),
        "A_B_2025.csv": make_sensor_file(
            'Date,pm25_mean,"no2, road",NO2', " ", 'End,"a,b",c,d', "End"
        ),
    }
    files_df = make_df(
        spark,
        "sensor_files",
        [(name, make_timestamp(1), text) for name, text in contents.items()],
    )
    null_fields = (None, None, None)
    assert_rows_equal(
        sensor_files.audit_files(files_df).drop("file_name"),
        [
            ("null", "empty", *null_fields),
            ("blank", "empty", *null_fields),
            ("page", "html", *null_fields),
            ("bare", "no_rows", *null_fields),
            ("narrow", "one_column", *null_fields),
            ("wide", "malformed", *null_fields),
            ("A_B", "ok", 2, 3, 2),
        ],
    )


def test_station_means_are_exact_and_grouped_by_reading_date(spark, tmp_path):
    content = make_sensor_file(
        "Date,time, Nitrogen dioxide ,unit,PM2.5 particulate",
        '01-02-2025,01:00,2.67,ugm-3,"10"',
        "02-02-2025,01:00, 2.68 ,ugm-3,No data",
        "1/3/2024 06:00,,-0.01",
        "2/3/2024 06:00,,-0.04,,NaN",
        "31-02-2025,01:00,99,ugm-3,99",
        "End,,,,",
    )
    (tmp_path / "X_2025.csv").write_text(content.replace("\n", "\r\n"))
    readings_df = sensor_files.parse_sensor_readings(
        folders.sensor_files(spark, str(tmp_path))
    )

    assert readings_df.count() == 8
    assert readings_df.agg({"reading_date": "min"}).first()[0] == datetime.date(
        2024, 3, 1
    )
    assert_rows_equal(
        air.station_months(readings_df),
        [("X", "NO2", 2025, 2, 2, 2.68), ("X", "NO2", 2024, 3, 2, -0.02)]
        + [("X", "PM25", 2025, 2, 1, 10.0)],
    )


def test_saved_responses_are_read_from_folders(spark, tmp_path):
    (tmp_path / "postcode").mkdir()
    body = {"success": True, "features": [{"attributes": {"pcds": "QA1 1AA"}}]}
    (tmp_path / "postcode" / "1.json").write_text(json.dumps(body))

    features_df = service_pages.parse_layer_features(
        folders.service_pages(spark, str(tmp_path)), "postcode"
    )
    assert_rows_equal(features_df.select("postcode"), [("QA1 1AA",)])
    responses_df = folders.catalogue_responses(spark, str(tmp_path))
    assert catalogue.get_latest_response(responses_df).count() == 1


def test_station_means_handle_high_precision_and_large_readings(spark):
    lines = ["1-1-2025,0.00500000001", "1-2-2025,0.005", "1-3-2025,9000000000000000"]
    files_df = make_df(
        spark,
        "sensor_files",
        [("X_2025.csv", make_timestamp(1), make_sensor_file("Date,NO2", *lines))],
    )
    means_df = air.station_months(sensor_files.parse_sensor_readings(files_df))
    assert_rows_equal(
        means_df.select("month", "mean_concentration"), [(1, 0.01), (2, 0.0), (3, 9e15)]
    )


def test_station_means_include_extreme_readings_without_overflow(spark):
    monthly_values = [("10", "1" + "0" * 18), ("10", "9.99e37"), ("1.7e308", "1.7e308")]
    monthly_values.append(("1e30", "-1e30", "1"))
    lines = [
        f"1-{month}-2025,{value}"
        for month, values in enumerate(monthly_values, 1)
        for value in values
    ]
    files_df = make_df(
        spark,
        "sensor_files",
        [("X_2025.csv", make_timestamp(1), make_sensor_file("Date,NO2", *lines))],
    )
    means_df = air.station_months(sensor_files.parse_sensor_readings(files_df))
    assert_rows_equal(
        means_df.select("month", "readings", "mean_concentration"),
        [(1, 2, 5e17), (2, 2, 4.995e37), (3, 2, 1.7e308), (4, 3, 0.33)],
    )
