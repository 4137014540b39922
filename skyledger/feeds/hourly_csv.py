"""Parse the unquoted hourly CSV, where every comma is a delimiter and null is ``None`` or an empty field."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    get,
    posexplode,
    size,
    split,
    substring_index,
    transform,
    when,
)

from skyledger.feeds.records import to_records
from skyledger.functions.text import parse_decimal, parse_integer
from skyledger.functions.times import parse_time
from skyledger.schemas import HOURLY_FIELDS, SAVED_FILES, WEATHER_HOURLY

NULL_VALUES = ("None", "")
_NUMBER_PARSERS = {"int": parse_integer, "double": parse_decimal}


def extract_data_lines(files: DataFrame) -> DataFrame:
    """Return ``file_id``, ``line_no`` and ``line`` for non-empty lines, skipping the header without validating it."""
    lines = files.select(
        "file_id", posexplode(split("body", r"\r?\n")).alias("index", "line")
    )
    return lines.filter("index > 0 and line != ''").select(
        "file_id", (col("index") + 1).alias("line_no"), "line"
    )


def get_distinct_areas(lines: DataFrame) -> DataFrame:
    """Return the distinct ``area`` values, including those from malformed lines."""
    return lines.select(substring_index("line", ",", 1).alias("area")).distinct()


def build_export_records(lines: DataFrame) -> DataFrame:
    """Build records with parsed numeric fields. All other fields, including the timestamp, remain strings."""
    return _parse_records(lines, _NUMBER_PARSERS, required=())


def build_table_records(lines: DataFrame) -> DataFrame:
    """Build hourly table records, which also require a valid timestamp, an area and a source."""
    return _parse_records(
        lines, {**_NUMBER_PARSERS, "timestamp_ntz": parse_time}, WEATHER_HOURLY.required
    )


def _parse_records(
    lines: DataFrame, parsers: dict, required: tuple[str, ...]
) -> DataFrame:
    fields = transform(
        split("line", ","), lambda field: when(~field.isin(*NULL_VALUES), field)
    )
    columns = {}
    reason = when(size("fields") != len(HOURLY_FIELDS), "field_count")
    for index, (name, data_type) in enumerate(HOURLY_FIELDS.items()):
        raw_value = get("fields", index)
        columns[name] = (
            parsers[data_type](raw_value) if data_type in parsers else raw_value
        )
        if name in required:
            reason = reason.when(raw_value.isNull(), f"no_{name}")
        if data_type in parsers:
            reason = reason.when(
                raw_value.isNotNull() & col(name).isNull(), f"bad_{name}"
            )
    typed = lines.withColumn("fields", fields).withColumns(columns)
    return to_records(
        typed,
        SAVED_FILES,
        *columns,
        position=col("line_no"),
        reason=reason,
        detail=col("line"),
    )
