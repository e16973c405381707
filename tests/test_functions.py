import csv as python_csv
import datetime
import io
import math
import random
from fractions import Fraction

import pytest

from rxgradient.functions import csv, exact, json, stats, text
from rxgradient.functions.drugs import drug_category
from rxgradient.functions.sql import quote
from tests.support import make_df


def evaluate_expr(
    spark, expression: str, values: list, data_type: str = "STRING"
) -> list:
    """Evaluate a SQL expression for each value, exposed as column ``x``, preserving input order."""
    df = make_df(spark, f"place INT, x {data_type}", enumerate(values))
    return [row[1] for row in sorted(df.selectExpr("place", expression).collect())]


def assert_expr_results(
    spark, expression: str, cases: dict, data_type: str = "STRING"
) -> None:
    assert (
        dict(zip(cases, evaluate_expr(spark, expression, list(cases), data_type)))
        == cases
    )


def test_quote_escapes_special_characters(spark):
    special_chars = "it's a \\ \n ${env:HOME} %_ \\% é"
    assert spark.sql(f"SELECT {quote(special_chars)}").first()[0] == special_chars


def test_normalise_postcode_trims_unicode_whitespace(spark):
    cases = {
        "\tqa5 1qg ": "QA5 1QG",
        " qa5  1qg\r\n": "QA5  1QG",
        "qa51qg": "QA51QG",
        " \t": None,
        "": None,
        None: None,
    }
    assert_expr_results(spark, text.normalise_postcode("x"), cases)


def test_year_and_month_require_ascii_digits(spark):
    cases = {
        "202511": (2025, 11),
        "2026-01": (2026, 1),
        "2026-1": (2026, None),
        "2025+1": (2025, None),
        " 202511": (None, 11),
        "202511 ": (2025, None),
        "20251\n": (2025, None),
        "2.05-99": (None, 99),
        "2 05.1": (None, None),
        "\x7f202-1\x7f": (None, None),
        "٢٠٢٥١١": (None, None),
        "7": (7, 7),
        "pending": (None, None),
        "": (None, None),
        None: (None, None),
    }
    assert_expr_results(
        spark, f"struct({text.extract_year('x')}, {text.extract_month('x')})", cases
    )


def test_month_key_preserves_unicode_letters(spark):
    assert_expr_results(
        spark,
        text.month_key("x"),
        {"RX 2025-11 (é/月_)": "RX_2025_11__é_月__", "😀": "_", "": ""},
    )


def test_contains_any_matches_terms_literally(spark):
    cases = {"North A.B": True, "AxB": False, " QNC ": True, "": False, None: False}
    assert_expr_results(spark, text.contains_any("x", ["a.b", "Qnc"]), cases)


def test_parses_only_finite_decimal_numbers(spark):
    valid = {
        " 12.5 ": 12.5,
        "-0.4\r": -0.4,
        "+3": 3.0,
        ".5": 0.5,
        "7.": 7.0,
        "1e2": 100.0,
    }
    invalid = ["NaN", "inf", "<0.5", "No data", "1d", "0x1p3", "1e999", "1 2", "", None]
    assert_expr_results(
        spark,
        text.to_finite_double(text.extract_numeric_text("x")),
        valid | dict.fromkeys(invalid),
    )


def test_parses_only_valid_day_first_dates(spark):
    valid = {
        "01-02-2025": datetime.date(2025, 2, 1),
        " 1/2/2025 24:00": datetime.date(2025, 2, 1),
        "29-02-2024\r": datetime.date(2024, 2, 29),
    }
    invalid = [
        "29-02-2025",
        "1-13-2025",
        "1-2-25",
        "2025-02-01",
        "1-2-20255",
        "1-1-0000",
        "End",
        "",
    ]
    assert_expr_results(
        spark, text.parse_day_first_date("x"), valid | dict.fromkeys([*invalid, None])
    )


def test_drug_category_uses_first_matching_prefix(spark):
    cases = {
        "0601022B0": "diabetes",
        "0602010V0": "endocrine",
        "0403": "antidepressants",
    }
    unmatched = ["0410030C0", " 0403", "403", "", None]
    assert_expr_results(
        spark, drug_category("x"), cases | dict.fromkeys(unmatched, "other")
    )


@pytest.mark.parametrize("digits", [0, 1, 2])
def test_division_rounding_matches_exact_fractions(spark, digits):
    rng = random.Random(digits)
    pairs = [
        (rng.randint(-3000, 3000), rng.choice([-200, 2, 3, 8, 20, 200]))
        for _ in range(500)
    ]
    pairs += [(1005, 1000), (2675, 1000), (2**62, 2**30 + 1), (0, -5)]
    numerator = exact.whole("x[0]")
    denominator = exact.whole("x[1]")
    half_away, half_even = (
        f(numerator, denominator, digits)
        for f in (exact.divide_half_away, exact.divide_half_even)
    )

    results = evaluate_expr(
        spark,
        f"struct({half_away}, {half_even})",
        [*pairs, (1, 0), (None, 1)],
        "ARRAY<LONG>",
    )

    for pair, result in zip(pairs, results):
        scaled = Fraction(*pair) * 10**digits
        rounded_away = math.copysign(math.floor(abs(scaled) + Fraction(1, 2)), scaled)
        assert result == (rounded_away / 10**digits, round(scaled) / 10**digits), pair
    assert results[-2:] == [(None, None)] * 2


def test_near_ties_round_half_to_even(spark):
    cases = {
        2.675: 2.68,
        2.665: 2.66,
        2.665 + 5e-10: 2.66,
        2.665 + 5e-9: 2.67,
        -0.135: -0.14,
    }
    assert_expr_results(
        spark, exact.round_near_ties_even("x", 2), cases | {None: None}, "DOUBLE"
    )


def test_invalid_utf8_replacement_matches_python(spark):
    rng = random.Random(0)
    alphabet = b"A,\x80\xbf\xc2\xe0\xa0\xed\xf0\x90\xf4\xff\xef\xbb"
    samples = [bytes(rng.choices(alphabet, k=rng.randint(0, 6))) for _ in range(2000)]
    samples += [b"\xef\xbb\xbfA", b"A\xef\xbb\xbf"]
    expected = [
        sample.decode("utf-8", "replace").removeprefix("\ufeff") for sample in samples
    ]
    assert evaluate_expr(spark, csv.decoded("x"), samples, "BINARY") == expected


def test_csv_written_by_python_round_trips(spark):
    rng = random.Random(1)
    tokens = ["a", " ", ",", '"', "\n", "\r\n", "\\", "é", ""]
    tables, csv_texts = [], []
    for _ in range(300):
        table = [
            [
                "".join(rng.choices(tokens, k=rng.randint(0, 4)))
                for _ in range(rng.randint(2, 5))
            ]
            for _ in range(rng.randint(0, 4))
        ]
        buffer = io.StringIO()
        python_csv.writer(buffer, lineterminator=rng.choice(["\n", "\r\n"])).writerows(
            table
        )
        tables.append(table)
        csv_texts.append(buffer.getvalue())
    parse_expr = f"transform({csv.records('x')}, line -> {csv.fields('line')})"
    assert evaluate_expr(spark, parse_expr, csv_texts) == tables


def test_parses_malformed_and_edge_case_csv(spark):
    long_field = 'x""\n' * 50_000
    cases = {
        "a,b\n\n \t\r\n1,2": [["a", "b"], ["1", "2"]],
        'a,5" nail\n1,"cut, off': [["a", '5" nail'], ["1", "cut, off"]],
        ",\r\n": [["", ""]],
        f'"{long_field}",1': [[long_field.replace('""', '"'), "1"]],
    }
    assert_expr_results(
        spark, f"transform({csv.records('x')}, line -> {csv.fields('line')})", cases
    )


def test_is_json_object_requires_single_well_formed_object(spark):
    valid = [
        "{}",
        ' \n{"a": [1, {"b": null}]} \n',
        '{"a": 1, "a": 2}',
        '{"complete": false}',
    ]
    invalid = [
        '{"a": 1',
        '{"a": "b',
        '{"a": 1} x',
        '{"a": 1}}',
        "{}{}",
        "{'a': 1}",
        '{"a": NaN}',
    ]
    invalid += [
        '{"a": 1,}',
        '{"a": "\\q"}',
        '{"a": "\n"}',
        "[{}]",
        "null",
        "<html>",
        "",
        None,
    ]
    assert_expr_results(
        spark,
        json.is_json_object("x"),
        dict.fromkeys(valid, True) | dict.fromkeys(invalid, False),
    )


def test_p_values_match_closed_forms(spark):
    cases = [
        (0.8, 4.0),
        (0.5, 3.0),
        (1.0, 9.0),
        (-1.0, 3.0),
        (0.0, 9.0),
        (0.5, 2.0),
        (None, 9.0),
    ]
    cases.append((1.959964e-5, 1e10))
    results = evaluate_expr(
        spark, stats.correlation_p_value("x[0]", "x[1]"), cases, "ARRAY<DOUBLE>"
    )
    assert results == pytest.approx([0.2, 2 / 3, 0, 0, 1, None, None, 0.05], abs=1e-5)
