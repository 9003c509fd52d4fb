"""Strict text parsing and 32-bit arithmetic as Column expressions.

All of these stay inside Catalyst (no Python), so they run in whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

DECIMAL = T.DecimalType(37, 18)
DECIMAL_DIFF = T.DecimalType(38, 18)

# Decimal text: optional sign, digits with an optional point, optional exponent,
# nothing else (no white space, no thousands separator, no NaN).
DECIMAL_TEXT_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"

# Integer text: optional sign then digits only; leading zeros allowed.
INT_TEXT_PATTERN = r"^[+-]?[0-9]+\z"

INT32_MIN = -(2 ** 31)
INT32_MAX = 2 ** 31 - 1


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_decimal_text(c, dtype: T.DecimalType = DECIMAL) -> Column:
    """Decimal text to a decimal; text outside the strict grammar, or out of range, gives null."""
    c = _col(c)
    return F.when(c.rlike(DECIMAL_TEXT_PATTERN), c.try_cast(dtype))


def decimal_text_is_valid(c) -> Column:
    """True for null text or text that parses; false for text that does not."""
    c = _col(c)
    return c.isNull() | parse_decimal_text(c).isNotNull()


def parse_int_text(c) -> Column:
    """Integer text to a 32-bit int: sign and digits only, within range, else null.

    Spark's own cast accepts surrounding white space; this does not.
    """
    c = _col(c)
    as_long = c.try_cast(T.DecimalType(38, 0))
    return F.when(
        c.rlike(INT_TEXT_PATTERN) & as_long.between(INT32_MIN, INT32_MAX),
        as_long.cast(T.IntegerType()),
    )


def wrap_int32(c) -> Column:
    """A long reduced to 32-bit two's complement, as Java int arithmetic wraps."""
    c = _col(c).cast(T.LongType())
    return (F.pmod(c + F.lit(2 ** 31), F.lit(2 ** 32)) - F.lit(2 ** 31)).cast(T.IntegerType())


def int_diff(new, old) -> Column:
    """new - old with null read as 0 and the result wrapped to 32 bits."""
    n = F.coalesce(_col(new).cast(T.LongType()), F.lit(0).cast(T.LongType()))
    o = F.coalesce(_col(old).cast(T.LongType()), F.lit(0).cast(T.LongType()))
    return wrap_int32(n - o)
