"""Convert the hourly archive's imperial units to metric."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import rint

KILOMETRES_PER_MILE = 1.609344
MILLIMETRES_PER_INCH = 25.4
HECTOPASCALS_PER_INCH_OF_MERCURY = 33.8639


def to_celsius(fahrenheit: Column) -> Column:
    """Convert Fahrenheit to integer degrees Celsius, rounding half to even."""
    return rint((fahrenheit - 32) / 1.8).try_cast("int")


def to_kilometres_per_hour(miles_per_hour: Column) -> Column:
    """Convert mph to integer km/h, rounding half to even."""
    return rint(miles_per_hour * KILOMETRES_PER_MILE).try_cast("int")
