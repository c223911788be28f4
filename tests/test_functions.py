import csv
import math
import random
from datetime import date
from decimal import ROUND_HALF_EVEN, ROUND_HALF_UP, Decimal, localcontext

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, DoubleType, IntegerType, ShortType

from coverlake.functions import content, documents, identifiers, numbers
from coverlake.functions.dates import age_in_years
from coverlake.functions.scores import mean_absolute_error, r_squared
from tests.support import make_df


def apply(column, schema, rows):
    rows = [row if isinstance(row, tuple) else (row,) for row in rows]
    return [row[0] for row in make_df(schema, rows).select(column).collect()]


def test_missing_numbers_become_null():
    assert apply(
        numbers.to_finite_double("x"),
        "x DOUBLE",
        [1.5, -999.0, math.nan, math.inf, -math.inf],
    ) == [1.5, *[None] * 4]
    assert apply(
        numbers.to_finite_double("x"), "x STRING", ["1.5", "x", "NaN", "-999"]
    ) == [1.5, None, None, None]
    assert apply(numbers.null_if_suppressed("x"), "x INT", [0, -999, None]) == [
        0,
        None,
        None,
    ]


INVALID_NUMBER_CASES = dict.fromkeys(
    [
        None,
        "",
        " ",
        "n/a",
        "1,204",
        "NaN",
        "Infinity",
        "-999",
        "-999.0",
        "1d",
        "0x10",
        "1 2",
        ".",
    ]
)


@pytest.mark.parametrize(
    ("data_type", "cases"),
    [
        (
            IntegerType(),
            {
                " 12 ": 12,
                "+007": 7,
                "12.0": 12,
                "1e3": 1000,
                "0": 0,
                "12.5": None,
                "2147483648": None,
            },
        ),
        (
            IntegerType(),
            {
                "-0.0": 0,
                "100": 100,
                "1." + "0" * 40 + "1": None,
                "1e-400": None,
                "5." + "0" * 50: 5,
            },
        ),
        (ShortType(), {"2024": 2024, "40000": None, "-9.99e2": None}),
        (
            DecimalType(14, 5),
            {
                ".5": Decimal("0.5"),
                "0.1234500": Decimal("0.12345"),
                "0.123456": None,
                "1e9": None,
            },
        ),
        (DoubleType(), {"\t1.25 ": 1.25, "5.": 5.0, "1E-3": 0.001, "1e999": None}),
    ],
)
def test_parse_number_accepts_only_values_that_fit_target_type(data_type, cases):
    cases = {**INVALID_NUMBER_CASES, **cases}
    assert (
        dict(
            zip(
                cases,
                apply(numbers.parse_number("x", data_type), "x STRING", cases),
                strict=True,
            )
        )
        == cases
    )


@pytest.mark.parametrize(
    ("half_even", "mode"), [(False, ROUND_HALF_UP), (True, ROUND_HALF_EVEN)]
)
def test_exact_ratio_avoids_double_rounding(half_even, mode):
    rng = random.Random(3)
    pairs = [
        (Decimal(rng.randint(-2000, 2000)) / 200, rng.choice([-8, -1, 1, 2, 3, 7]))
        for _ in range(300)
    ]
    # This ratio is just below a rounding tie, by a margin that decimal division would round away.
    pairs.append((Decimal("1004999999999.99999"), 10**12))
    with localcontext(prec=60):
        expected = [
            (numerator / denominator).quantize(Decimal("0.01"), mode)
            for numerator, denominator in pairs
        ]
    ratio = numbers.exact_ratio("top", "bottom", 2, half_even=half_even)
    undefined_pairs = [(Decimal(1), 0), (None, 1), (Decimal(1), None)]
    assert apply(
        ratio, "top DECIMAL(35,5), bottom BIGINT", pairs + undefined_pairs
    ) == [*expected, None, None, None]


def test_round_scaled_matches_numpy():
    values = [1.015, 2.675, 0.125, -0.125, 7.0]
    assert (
        apply(numbers.round_scaled(F.col("x"), 2), "x DOUBLE", values)
        == np.round(values, 2).tolist()
    )


def test_contract_number_is_zero_padded_without_truncation():
    contract_numbers = apply(
        identifiers.contract_number("QTE-"), "member_id BIGINT", [42, 1234567890, None]
    )
    assert contract_numbers == ["QTE-00000042", "QTE-1234567890", None]


def test_claim_number_is_truncated_by_code_points():
    assert apply(
        identifiers.claim_number(), "source_claim_id STRING", ["𠮷" * 30, "c1"]
    ) == ["𠮷" * 24, "c1"]


def test_leap_day_birthday_falls_on_march_1_in_non_leap_years():
    as_of_dates = [date(2026, 2, 28), date(2026, 3, 1), date(2028, 2, 29)]
    ages = apply(
        age_in_years("born", "day"),
        "born DATE, day DATE",
        [(date(1996, 2, 29), as_of) for as_of in as_of_dates],
    )
    assert ages == [29, 30, 32]


def test_data_row_count_uses_raw_bytes():
    file_contents = [
        b"",
        b"h",
        b"h\na\nb\n",
        b"h\r\na\r\nb",
        b"\xf0\n\xe2\n\xff\n",
        None,
    ]
    assert apply(content.data_row_count("b"), "b BINARY", file_contents) == [
        0,
        0,
        2,
        1,
        2,
        None,
    ]


def test_parse_csv_line_matches_csv_module():
    lines = [
        "a,b",
        ",",
        '"a,b",c',
        '"say ""hi""",',
        '"",x,""""',
        ' a , "b" ',
        'in"side,x',
        f'"{"ab,x" * 50_000}",y',
    ]
    csv.field_size_limit(10**6)
    assert apply(content.parse_csv_line("line"), "line STRING", lines) == list(
        csv.reader(lines)
    )


def test_json_predicates_enforce_strict_types_and_syntax(spark):
    # Synthetic documents; most are intentionally invalid.
    cases = {
        ' { "a" : true } ': (True, True, False),
        '{"a": "true"}': (True, False, False),
        '{"a": 1}': (True, False, False),
        '{"a": null}': (True, False, False),
        '{"a": false, "a": true}': (True, True, False),
        '{"a": true, "a": [3, null, {"b": "true"}, {"b": true}]}': (True, False, True),
        '{"a": [[{"b": true}]]}': (True, False, False),
        '{"a": {"b": true}}': (True, False, False),
        '{"a": "[{\\"b\\": true}]"}': (True, False, False),
        **dict.fromkeys(
            [
                None,
                "",
                '{"A": true}',
                '[{"a": true}]',
                '{"a": true',
                '{"a": true} x',
                '{"a": true},1',
                '{"a": true}]',
            ],
            (False, False, False),
        ),
        "{'a': true}": (False, False, False),
    }
    documents.allow_duplicate_json_keys(spark)
    parsed_df = make_df("t STRING", [(text,) for text in cases]).withColumn(
        "d", documents.parse_document("t")
    )
    predicates = [
        documents.has_path("d", "$.a"),
        documents.has_value("d", "$.a", True),
        documents.has_element("d", "$.a", "$.b", True),
    ]
    assert {
        row[0]: tuple(row[1:]) for row in parsed_df.select("t", *predicates).collect()
    } == cases


def test_regression_metrics():
    metrics = [r_squared("y", "p"), mean_absolute_error("y", "p")]
    assert make_df("y DOUBLE, p DOUBLE", [(1.0, 2.0), (3.0, 3.0)]).agg(
        *metrics
    ).first() == (0.5, 0.5)
    assert make_df("y DOUBLE, p DOUBLE", [(0.1, 0.1)] * 7).agg(*metrics).first() == (
        None,
        0.0,
    )
