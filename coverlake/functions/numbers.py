"""Missing-value handling, strict number parsing and exact rounding."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DecimalType, DoubleType

# Sentinel that public-health feeds publish in place of a suppressed value.
SUPPRESSED = -999

_PLAIN_NUMBER = r"\A[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"


def null_if_suppressed(column: str) -> Column:
    """Replace the suppression sentinel with null in an integer or decimal column."""
    return F.expr(f"CASE WHEN {column} <> {SUPPRESSED} THEN {column} END")


def to_finite_double(column: str) -> Column:
    """Cast to double, returning null for suppressed, NaN, infinite or non-numeric values."""
    return F.expr(_finite_double_sql(column))


def parse_number(column: str, data_type: DataType) -> Column:
    """Parse feed text as the given numeric type without changing its value.

    Surrounding spaces and tabs are allowed. Returns null for suppressed values, for anything other than a plain
    finite number ('n/a', '1,204', 'NaN'), and for values that an integer or decimal type would have to round.
    """
    trimmed = f"trim(BOTH ' \\t' FROM {column})"
    type_name = data_type.simpleString()
    if isinstance(data_type, DoubleType):
        return F.expr(
            f"CASE WHEN {trimmed} RLIKE r'{_PLAIN_NUMBER}' THEN {_finite_double_sql(trimmed)} END"
        )
    # Fast path: nearly all fields are plain digits within the type's scale, so a direct cast cannot round them.
    fraction_pattern = (
        rf"(?:\.[0-9]{{0,{data_type.scale}}})?"
        if isinstance(data_type, DecimalType)
        else ""
    )
    fast_path_pattern = rf"\A[0-9]{{1,18}}{fraction_pattern}\z"
    parsed = f"try_cast(try_cast({trimmed} AS DECIMAL(38,18)) AS {type_name})"
    # Rounding always changes the significant digits, regardless of how many decimal places the input has.
    is_lossless = f"{_significant_digits_sql(trimmed)} = {_significant_digits_sql(f'CAST({parsed} AS STRING)')}"
    return F.expr(
        f"""CASE WHEN {column} RLIKE r'{fast_path_pattern}' THEN try_cast({column} AS {type_name})
        WHEN {trimmed} RLIKE r'{_PLAIN_NUMBER}' AND {parsed} <> {SUPPRESSED} AND {is_lossless} THEN {parsed} END"""
    )


def exact_ratio(
    numerator: str, denominator: str, scale: int, *, half_even: bool = False
) -> Column:
    """Divide integers or decimals, rounding once to ``scale`` decimal places. Null if the denominator is zero.

    Spark's decimal division can keep as few as six decimal places, so rounding its result would round twice.
    This uses the integer quotient and remainder instead. Ties round away from zero, or to even with ``half_even``.
    """
    dividend = f"(abs({numerator}) * {10**scale})"
    divisor = f"(CASE WHEN {denominator} <> 0 THEN abs({denominator}) END)"
    quotient = f"({dividend} DIV {divisor})"
    twice_remainder = f"({dividend} % {divisor} * 2)"
    round_up_on_tie = f"{quotient} % 2 = 1" if half_even else "true"
    rounded = f"({quotient} + IF({twice_remainder} > {divisor} OR {twice_remainder} = {divisor} AND {round_up_on_tie}, 1, 0))"
    sign = f"IF(({numerator} < 0) = ({denominator} < 0), 1, -1)"
    return F.expr(f"{sign} * {rounded} * {Decimal(1).scaleb(-scale):f}BD")


def round_scaled(value: Column, scale: int) -> Column:
    """Round a double the way NumPy and pandas do: scale it, round half to even, and scale it back."""
    return F.rint(value * 10**scale) / 10**scale


def sum_money(column: str, precision: int = 24) -> Column:
    """Return the exact sum of a monetary column, or 0 if there are no non-null values."""
    return F.expr(f"CAST(coalesce(sum({column}), 0) AS DECIMAL({precision},2))")


def _finite_double_sql(value: str) -> str:
    number = f"try_cast({value} AS DOUBLE)"
    # Spark orders NaN above infinity, so one comparison excludes both.
    return f"CASE WHEN {number} <> {SUPPRESSED} AND abs({number}) < DOUBLE('Infinity') THEN {number} END"


def _significant_digits_sql(text: str) -> str:
    return (
        f"trim(BOTH '0' FROM substring_index(translate({text}, 'e+-.', 'E'), 'E', 1))"
    )
