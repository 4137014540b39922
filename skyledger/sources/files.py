"""Readers that load raw files into the landing table schemas, and writers for exports.

The writers fail if the output path exists, so they never overwrite data.

Given a ``FileCatalog``, a reader assigns each file an id that stays stable as files are added, which the processed-row
log and the quarantine require. Files discovered in later runs get higher ids. Without one, ids are valid for one read.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from itertools import takewhile

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_remove,
    call_function,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    create_map,
    explode,
    expr,
    from_json,
    least,
    lit,
    ltrim,
    monotonically_increasing_id,
    nullifzero,
    regexp_extract,
    regexp_replace,
    shiftleft,
    size,
    spark_partition_id,
    split,
    to_json,
    trim,
    try_element_at,
    when,
)

from skyledger.functions.array_splits import BLOCK_BYTES
from skyledger.functions.text import plain_number, quote_csv_field
from skyledger.functions.times import parse_date
from skyledger.operators.lookup import Lookup
from skyledger.operators.numbering import with_row_numbers
from skyledger.schemas import CITY_CATALOG, HOURLY_FIELDS, TableSpec
from skyledger.session import checkpoint_as_table
from skyledger.sources import filesystem, folders
from skyledger.sources.dataset import file_fingerprint_columns
from skyledger.sources.file_catalog import FileCatalog
from skyledger.sources.headed_csv import read_csv_by_header

HOURLY_CSV = TableSpec(
    "hourly_csv",
    HOURLY_FIELDS,
    key=("area", "obs_time"),
    indexed_column="area",
    file_format="csv",
    file_options={
        "header": "true",
        "nullValue": "None",
        "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss",
        "escape": '"',
        "multiLine": "true",
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
    },
)
# Required header columns for the provider's city list and the railway station list.
CATALOG_HEADER = ("Location_ID", "Location_Name_ZH")
STATION_HEADER = ("station_name", "city_name")
_HOURLY_HEADER_PATTERN = r"^area,code,obs_time,tempe?rature,"
# Raw file ids start above all landed file ids and are spaced widely enough to give each line its own id.
_FIRST_FILE_ID, _FILE_ID_STEP = 2**62, 2**40


def parse_archive_path() -> dict[str, Column]:
    """Parse ``city`` and ``month_start`` from a ``path`` of ``<city>/<year>-<month>.json``; other names give a null month."""
    month = parse_date(
        concat(regexp_extract("path", r"/([^/]*)\.json\z", 1), lit("-1"))
    )
    return {"city": try_element_at(split("path", "/"), lit(-2)), "month_start": month}


def decode_file_id(file_id: Column) -> tuple[Column, Column]:
    """Decode a ``file_id`` from these readers into its catalog id and line number, if any. Other ids give nulls."""
    offset = when(file_id >= _FIRST_FILE_ID, file_id - _FIRST_FILE_ID)
    return call_function("div", offset, lit(_FILE_ID_STEP)), nullifzero(
        offset % _FILE_ID_STEP
    )


def read_archive_folders(
    spark: SparkSession, root: str, catalog: FileCatalog | None = None
) -> DataFrame:
    """Read ``<root>/<city>/<year>-<month>.json`` into the ``archive_files`` schema, plus ``file_fingerprint_columns``.

    New ids are assigned in month order, so an observation duplicated in two new files is taken from the earlier one.
    """
    path_columns = parse_archive_path()
    return _read_text(
        spark,
        f"{root}/*/*.json",
        catalog,
        whole=True,
        first_by=[path_columns["month_start"]],
    ).select(
        "file_id",
        *(column.alias(name) for name, column in path_columns.items()),
        col("value").alias("body"),
        lit(None).cast("timestamp_ntz").alias("fetched_at"),
        "stored_in",
        "stamp",
    )


def read_saved_files(
    spark: SparkSession, path: str, kind: str, catalog: FileCatalog | None = None
) -> DataFrame:
    """Read whole UTF-8 files, such as station dumps, into the ``saved_files`` schema. New ids follow path order."""
    body = ltrim("value", lit("\ufeff")).alias("body")
    return _read_text(spark, path, catalog, whole=True).select(
        "file_id", lit(kind).alias("kind"), body
    )


def read_tree_blocks(
    spark: SparkSession,
    path: str,
    catalog: FileCatalog | None = None,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Read area trees of any size like ``read_saved_files``, but with one row per numbered ``block`` of a file.

    Each task reads only its own blocks. A block boundary may fall inside a multibyte character.
    """
    blocks = folders.read_blocks(
        _list_files_with_ids(spark, path, catalog).select("file_id", "uri", "size"),
        block_bytes,
    )
    body = "if(block = 0 and substring(content, 1, 3) = X'EFBBBF', substring(content, 4), content)"
    return blocks.selectExpr(
        "file_id", "'area_tree' as kind", f"string({body}) as body", "block"
    )


def read_saved_lines(
    spark: SparkSession, path: str, kind: str, catalog: FileCatalog | None = None
) -> DataFrame:
    """Read JSON Lines files into the ``saved_files`` schema, for files too large for a single task.

    Each line holds one root of an area tree, or a subset of a station dump's entries. Every line
    is treated as a separate file, whose id is the source file's id plus the line number.
    """
    body = concat(lit("["), "value", lit("]")) if kind == "area_tree" else col("value")
    lines = _read_text(spark, path, catalog).filter(trim("value") != "")
    return lines.select(
        expr("file_id + line_no as file_id"),
        lit(kind).alias("kind"),
        body.alias("body"),
    )


def read_hourly_lines(
    spark: SparkSession, path: str, catalog: FileCatalog | None = None
) -> DataFrame:
    """Read the data lines of unquoted hourly CSV files of any size, in the schema of ``hourly_csv.extract_data_lines``.

    ``line_no`` is the physical, 1-based line number, so it stays stable when lines are appended or files are added.
    """
    lines = _read_text(spark, path, catalog).selectExpr(
        "file_id", "line_no", "value as line"
    )
    return lines.filter(
        (col("line") != "") & ~col("line").rlike(_HOURLY_HEADER_PATTERN)
    )


def read_hourly_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read well-formed hourly CSV with its declared schema, matching columns by position and ignoring header names."""
    return spark.read.options(**HOURLY_CSV.file_options).csv(
        path, HOURLY_CSV.ddl, mode="FAILFAST"
    )


def read_catalog_records(spark: SparkSession, path: str) -> DataFrame:
    """Read the provider's city list with each record's position as ``place``. Ids stay strings; coordinates are optional."""
    records = read_csv_by_header(spark, path, CATALOG_HEADER, ("Latitude", "Longitude"))
    return records.select(
        "place",
        *(col(name).try_cast(dtype) for name, dtype in CITY_CATALOG.columns.items()),
    )


def read_catalog_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read the provider's city list into the ``city_catalog`` schema."""
    return read_catalog_records(spark, path).drop("place")


def read_station_list_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read CSV with the columns ``station_name`` and ``city_name`` as list entries, in file order."""
    return (
        read_csv_by_header(spark, path, STATION_HEADER)
        .toDF("entry_id", "name", "detail")
        .dropna(subset="name")
    )


def read_name_list(spark: SparkSession, path: str) -> DataFrame:
    """Read UTF-8 text with one name per line as list entries. Empty lines are skipped, and nothing is trimmed."""
    entries = spark.read.text(path).select(
        _position_in_file().alias("entry_id"), col("value").alias("name")
    )
    return entries.filter(col("name") != "")


def write_quoted_csv(df: DataFrame, path: str) -> DataFrame:
    """Write CSV with strings quoted, numbers unquoted and null as ``""``; return the data lines read back from it.

    Spark's CSV writer quotes either all fields or as few as possible, so the lines are built here.
    """
    header = ",".join(f'"{name}"' for name in df.columns)
    line = concat_ws(
        ",",
        *(
            coalesce(_format_csv_field(col(name), dtype), lit('""'))
            for name, dtype in df.dtypes
        ),
    )
    line_with_header = concat(
        when(_row_index_in_partition() == 0, header + "\n").otherwise(""), line
    )
    df.select(line_with_header).write.option("maxRecordsPerFile", 0).text(path)
    return (
        df.sparkSession.read.text(path, lineSep="\n")
        .toDF("line")
        .filter(col("line") != header)
    )


def write_json_object(pairs: DataFrame, path: str) -> DataFrame:
    """Write two string columns, unique keys and their values, as one JSON object; return the pairs read back from it.

    The directory ``path`` gets a single file with one member per line. Members are serialized in
    parallel, streamed through the single write task, and read back line by line.
    """
    key, value = pairs.columns
    spark = pairs.sparkSession
    member = regexp_replace(to_json(create_map(key, value)), r"^\{|\}\z", "")
    braces = spark.range(1, numPartitions=1).selectExpr(
        "stack(2, 0, '{', 2, '}') as (section, text)"
    )
    lines = pairs.select(lit(1).alias("section"), member.alias("text")).union(braces)
    comma = when(
        (_row_index_in_partition() > 1) & (col("section") == 1), ","
    ).otherwise("")
    sorted_lines = lines.repartition(1).sortWithinPartitions("section")
    sorted_lines.select(concat(comma, "text")).write.option(
        "maxRecordsPerFile", 0
    ).text(path)
    return read_json_object(spark, path).toDF(key, value)


def read_json_object(spark: SparkSession, path: str) -> DataFrame:
    """Read a JSON object of strings as ``key`` and ``value`` rows. No member may span multiple lines."""
    members = regexp_replace("value", r"\A[\s{,]+|[\s},]+\z", "")
    line_json = concat(lit("{"), members, lit("}"))
    return spark.read.text(path).select(
        explode(from_json(line_json, "map<string, string>", {"mode": "FAILFAST"}))
    )


def slugs_to_list_entries(pairs: DataFrame) -> DataFrame:
    """Convert (city, slug) pairs to list entries."""
    return pairs.toDF("name", "detail").withColumn("entry_id", lit(0).cast("bigint"))


def _format_csv_field(value: Column, dtype: str) -> Column:
    if dtype == "double":
        return plain_number(value)
    return (
        value.cast("string")
        if dtype in ("int", "bigint")
        else quote_csv_field(value.cast("string"))
    )


def _read_text(
    spark: SparkSession,
    path: str,
    catalog: FileCatalog | None,
    whole: bool = False,
    first_by: Sequence[Column] = (),
) -> DataFrame:
    """Read each line or whole file as ``value``, with the file's id, path and fingerprint. Lines also get a ``line_no``."""
    file_ids = _list_files_with_ids(spark, path, catalog, first_by).select(
        "stored_in", "path", "file_id"
    )
    text_df = spark.read.text(path, wholetext=whole)
    if whole:
        return Lookup.of(file_ids, "stored_in").join(
            text_df.select("value", *file_fingerprint_columns()), None
        )
    return _add_line_numbers(text_df, file_ids)


def _add_line_numbers(text_df: DataFrame, file_ids: DataFrame) -> DataFrame:
    """Number each file's lines from 1, offsetting task-local row ids by a prefix sum of the line counts per split.

    Line numbers identify quarantined lines, so they must not depend on how files are split or packed into tasks.
    """
    split_start = col("_metadata.file_block_start").alias("split")
    row_id = monotonically_increasing_id().alias("row")
    lines = checkpoint_as_table(
        text_df.select("value", *file_fingerprint_columns(), split_start, row_id)
    )
    split_stats = lines.groupBy("stored_in", "split").agg(
        count("*").alias("lines"), F.max("row").alias("last_row")
    )
    last_line_no = F.sum("lines").over(Window.partitionBy("stored_in").orderBy("split"))
    offsets = split_stats.select(
        "stored_in", "split", (last_line_no - col("last_row")).alias("shift")
    )
    lines_with_offsets = Lookup.of(
        offsets.join(file_ids, "stored_in"), "stored_in", "split"
    ).join(lines, None)
    return lines_with_offsets.withColumn("line_no", col("row") + col("shift")).drop(
        "split", "row", "shift"
    )


def _list_files_with_ids(
    spark: SparkSession,
    path: str,
    catalog: FileCatalog | None,
    first_by: Sequence[Column] = (),
) -> DataFrame:
    """List the files matching a path or glob, each identified by its ``path`` relative to the glob's literal prefix.

    Because the paths are relative, moving the base directory does not change any id.
    """
    pattern_segments = filter(None, filesystem.qualified(spark, path).split("/"))
    prefix_depth = len(
        list(
            takewhile(
                lambda segment: not re.search(r"[*?\[{]", segment), pattern_segments
            )
        )
    )
    file_segments = array_remove(split("path", "/"), "")
    relative_segments = F.slice(
        file_segments,
        least(lit(prefix_depth + 1), size(file_segments)),
        size(file_segments),
    )
    files = spark.read.load(path, "binaryFile").select(
        file_fingerprint_columns()[0],
        expr("path as uri"),
        expr("length as size"),
        array_join(relative_segments, "/").alias("path"),
    )
    files = (
        catalog.with_ids(files, *first_by)
        if catalog
        else with_row_numbers(files, "file_id", *first_by, "path")
    )
    return files.withColumn("file_id", _FIRST_FILE_ID + col("file_id") * _FILE_ID_STEP)


def _row_index_in_partition() -> Column:
    return monotonically_increasing_id() - shiftleft(
        spark_partition_id().cast("bigint"), 33
    )


def _position_in_file() -> Column:
    """Return a position that increases within a file. Splits have fewer rows than bytes, so their positions never overlap."""
    return col("_metadata.file_block_start") + _row_index_in_partition() + 1
