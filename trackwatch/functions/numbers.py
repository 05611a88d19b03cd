"""Numeric helpers for finite-value checks and decimal rounding based on the exact binary value.

Spark's ``round`` and ``bround`` use the shortest decimal representation of a double, so they treat
2.675 as a tie although the stored value is slightly smaller. Anomaly events must round the stored value.
"""

from __future__ import annotations

import sys
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, col, expr, lit, sequence, when

# Exact decimal digits of a double too large for a bigint. The mantissa is doubled `exponent` times in 18
# limbs of 18 digits. Doubling carries at most 1 into the next limb, so carries never cascade.
_LARGE_NUMBER_DIGITS_SQL = """
    ltrim('0', aggregate(
        sequence(1, {exponent}),
        concat(array_repeat(0L, 17), array(bigint(abs({x}) / pow(2, {exponent})))),
        (parts, step) -> transform(parts, (part, i) ->
            part * 2 % {base} + coalesce(get(parts, i + 1) * 2 div {base}, 0)),
        parts -> array_join(transform(parts, part -> lpad(string(part), 18, '0')), '')))
"""


def is_finite(value: Column | str) -> Column:
    """Return true unless the value is null, NaN or infinite. The result is never null."""
    number = col(value) if isinstance(value, str) else value
    return number.isNotNull() & number.between(-sys.float_info.max, sys.float_info.max)


def finite_or_null(value: Column | str) -> Column:
    """Replace NaN and infinity with null so that aggregates skip them."""
    number = col(value) if isinstance(value, str) else value
    return when(F.abs(number) <= sys.float_info.max, number)


def clamp(value: Column, low: float, high: float) -> Column:
    """Clamp the value to ``[low, high]``. Null stays null, and NaN becomes ``high``."""
    return when(value < low, low).when(value > high, high).otherwise(value)


def sequence_or_null(first: Column, last: Column) -> Column:
    """Return the sequence from ``first`` to ``last``, or null if it would be descending."""
    return when(first <= last, sequence(first, last))


def bucket_index(
    value: Column, boundaries: Sequence[Column | float], offset: int = 0
) -> Column:
    """Return ``offset`` plus the number of ascending ``boundaries`` below the value, using binary search."""
    if not boundaries:
        return lit(offset)
    mid = len(boundaries) // 2
    upper_bucket = bucket_index(value, boundaries[mid + 1 :], offset + mid + 1)
    return when(value > boundaries[mid], upper_bucket).otherwise(
        bucket_index(value, boundaries[:mid], offset)
    )


def _decimal_pattern(places: int) -> str:
    return f"0.{'0' * places}" if places else "0"


def round_even(value: Column, places: int) -> Column:
    """Round to ``places`` decimals, applying half-even rounding only to exact ties."""
    formatted = call_function("format_number", value, lit(_decimal_pattern(places)))
    return when(F.abs(value) < 2.0**52, formatted.cast("double")).otherwise(value)


def format_decimal(column: str, places: int, *, ties_away: bool = False) -> Column:
    """Format a column with ``places`` decimals, without digit grouping or scientific notation.

    Exact ties round to even. With ``ties_away`` they round away from zero, as in JavaScript's ``toFixed``,
    and negative zero loses its sign. Non-finite values are formatted as ``nan``, ``inf`` and ``-inf``.
    """
    x = f"double(`{column}`)"
    pattern = _decimal_pattern(places)
    digits = _LARGE_NUMBER_DIGITS_SQL.format(
        x=x, exponent=f"(floor(log2(abs({x}))) - 54)", base=10**18
    )
    rounded = (
        f"if(abs({x}) * {2 ** (places + 1)} % 2 = 1, round({x}, {places}), {x} + 0d)"
        if ties_away
        else x
    )
    return expr(f"""
        CASE WHEN isnan({x}) THEN 'nan'
             WHEN abs({x}) < {2**52} THEN format_number({rounded}, '{pattern}')
             ELSE concat(
                 if({x} < 0, '-', ''),
                 CASE WHEN abs({x}) = double('inf') THEN 'inf'
                      WHEN abs({x}) < {2**62} THEN concat(string(bigint(abs({x}))), '{pattern[1:]}')
                      ELSE concat({digits}, '{pattern[1:]}') END)
        END""")
