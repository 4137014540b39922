"""String trimming and conversions between strings and numbers. Invalid input returns null instead of raising."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    call_function,
    concat,
    left,
    length,
    lit,
    replace,
    when,
)

# Every character with the Unicode property White_Space.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

_DECIMAL_PATTERN = r"^\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d{1,2})?\s*\z"
# At least one decimal place, plus enough optional digits to represent the smallest double.
_PLAIN_NUMBER_FORMAT = "0.0" + "#" * 339


def strip(text: Column) -> Column:
    """Remove leading and trailing Unicode whitespace; Spark's ``trim`` only removes ASCII spaces."""
    return btrim(text, lit(WHITE_SPACE))


def drop_last_character(text: Column) -> Column:
    """Remove the last code point, regardless of its value."""
    return left(text, length(text) - 1)


def parse_integer(text: Column) -> Column:
    return text.try_cast("int")


def parse_decimal(text: Column, as_type: str = "double") -> Column:
    """Parse a decimal number. Unlike a cast, this returns null for ``NaN``, ``Infinity`` and ``1d``."""
    return when(text.rlike(_DECIMAL_PATTERN), text.try_cast(as_type))


def plain_number(value: Column) -> Column:
    """Format a double as the shortest string with at least one decimal place and no scientific notation."""
    return call_function("format_number", value, lit(_PLAIN_NUMBER_FORMAT))


def quote_csv_field(text: Column) -> Column:
    """Wrap text in double quotes, escaping embedded quotes by doubling them."""
    return concat(lit('"'), replace(text, lit('"'), lit('""')), lit('"'))
