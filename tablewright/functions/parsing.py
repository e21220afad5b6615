"""Lenient text-to-number parsing as Column expressions.

Raw exports hold numbers as text ("4.0", " 5", "1997.0", "n/a"). Spark 4 runs with
ANSI mode on, where a plain cast of such text throws. These helpers never throw:
unreadable text becomes NULL. They are built only from JVM-side expressions, so they
stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number: optional sign, digits with an optional fraction, optional exponent.
NUMBER_TEXT = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"
# NaN and infinities, any letter case, optional sign.
SPECIAL_TEXT = r"^\s*([+-]?)((?i)nan|inf|infinity)\s*$"
# A whole number with an optional fraction that is truncated: "1997.0", "-.5", "5.", ".".
WHOLE_TEXT = r"^\s*([+-]?)(\d*)(\.\d*)?\s*$"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_number(c: str | Column) -> Column:
    """Read text as a double: decimals with exponent, NaN and +-Infinity/inf in any case.

    Surrounding white space is ignored. Anything else, including Java-only forms such
    as ``5d`` or hexadecimal floats, gives NULL instead of failing.
    """
    c = _col(c)
    special = F.lower(F.regexp_extract(c, SPECIAL_TEXT, 2))
    sign = F.regexp_extract(c, SPECIAL_TEXT, 1)
    return (
        F.when(c.rlike(NUMBER_TEXT), c.try_cast("double"))
        .when(special == "nan", F.lit(float("nan")))
        .when((special != "") & (sign == "-"), F.lit(float("-inf")))
        .when(special != "", F.lit(float("inf")))
    )


def finite(v: str | Column) -> Column:
    """A double column with NaN and infinities replaced by NULL."""
    v = _col(v)
    return F.when(~F.isnan(v) & (F.abs(v) != float("inf")), v)


def finite_value(c: str | Column) -> Column:
    """Like :func:`parse_number`, but NaN and infinite readings also give NULL."""
    return finite(parse_number(c))


def star_value(c: str | Column) -> Column:
    """The star rating 1 to 5 read from text ('4.0' and ' 5' count), else NULL."""
    v = finite_value(c)
    return F.when(v.isin(1.0, 2.0, 3.0, 4.0, 5.0), v)


def lenient_int(c: str | Column) -> Column:
    """Read text as a 32-bit whole number, truncating any fraction toward zero.

    Accepts surrounding white space, an optional sign and digits with an optional
    fraction ("1997.0", " 1997.0", "-412.9", ".5", "5.", "."). Exponents, several dots,
    empty text and values outside the int range give NULL.
    """
    c = _col(c)
    valid = c.rlike(WHOLE_TEXT) & c.rlike(r"[\d.]")
    sign = F.regexp_extract(c, WHOLE_TEXT, 1)
    digits = F.regexp_extract(c, WHOLE_TEXT, 2)
    whole = F.concat(sign, F.when(digits == "", F.lit("0")).otherwise(digits))
    return F.when(valid, whole.try_cast("int"))


def is_missing(c: str | Column, data_type: str = "string") -> Column:
    """True for NULL, and for text that reads NaN ignoring case and surrounding space.

    For non-text columns only NULL (or a floating NaN) is missing. Never NULL itself,
    so it can be summed or counted directly.
    """
    c = _col(c)
    if data_type == "string":
        return c.isNull() | c.rlike(r"^\s*[nN][aA][nN]\s*$")
    if data_type in ("double", "float"):
        return c.isNull() | F.isnan(c)
    return c.isNull()


__all__ = [
    "NUMBER_TEXT",
    "SPECIAL_TEXT",
    "WHOLE_TEXT",
    "parse_number",
    "finite",
    "finite_value",
    "star_value",
    "lenient_int",
    "is_missing",
]
