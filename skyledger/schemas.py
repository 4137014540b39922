"""Explicit schemas for the stored tables and the landed data. Schema inference is never used."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

ARCHIVE_SOURCE = "0"
CURRENT_SOURCE = "1"
PROVINCE_LEVEL = 1
CITY_LEVEL = 2

# Ledgers that track job state: areas whose full backfill is complete, and station names whose search found no match.
FINISHED_AREAS = "finished_areas"
REJECTED_STATIONS = "rejected_stations"
LEDGERS = (FINISHED_AREAS, REJECTED_STATIONS)
# Allowlists of the locations that the three weather feeds track.
ALLOWLISTS = ("archive_cities", "daily_areas", "current_areas")


@dataclass(frozen=True)
class TableSpec:
    """A table's schema, constraints and storage layout.

    Attributes:
        columns: column names and their Spark types, in order.
        key: the columns intended to uniquely identify a row.
        time_column: the date or timestamp column used to partition files by year and month, if any.
        id_column: the sequential id column, assigned in insertion order, if any.
        stamp_column: the insertion timestamp column, if any.
        required: columns that must not be null.
        blank_by_default: string columns in which null is stored as ``''``.
        max_lengths: the maximum string lengths, in code points, that a relational copy of the table accepts.
        newest_wins: whether the latest row for a key supersedes earlier ones, so an upsert is just an append.
        clustered: whether each file is sorted by the key, so reading a few areas can skip most row groups.
        indexed_column: a column whose distinct values are stored alongside the rows of each append.
    """

    name: str
    columns: Mapping[str, str]
    key: tuple[str, ...] = ()
    time_column: str | None = None
    id_column: str | None = None
    stamp_column: str | None = None
    required: tuple[str, ...] = ()
    blank_by_default: tuple[str, ...] = ()
    max_lengths: Mapping[str, int] = field(default_factory=dict)
    newest_wins: bool = False
    clustered: bool = False
    indexed_column: str | None = None
    file_format: str = "parquet"
    file_options: Mapping[str, str] = field(default_factory=dict)

    @property
    def ddl(self) -> str:
        return ", ".join(
            f"`{name}` {data_type}" for name, data_type in self.columns.items()
        )

    @property
    def data_columns(self) -> list[str]:
        """The columns that come from a feed, excluding the metadata columns added on insert."""
        return [
            name
            for name in self.columns
            if name not in (self.id_column, self.stamp_column, "flags")
        ]


HOURLY_MEASURES = {
    "temperature": "int",
    "feels_like": "int",
    "dewpoint": "int",
    "humidity": "int",
    "wind": "string",
    "wind_dir": "int",
    "wind_speed": "int",
    "pressure": "double",
    "precip": "double",
    "weather": "string",
}
HOURLY_FIELDS = {
    "area": "string",
    "code": "string",
    "obs_time": "timestamp_ntz",
    **HOURLY_MEASURES,
    "source": "string",
}

# A row group is the smallest unit a scan can skip using min/max statistics, so clustered tables keep them small.
SMALL_ROW_GROUPS = {"parquet.block.row.count.limit": "100000"}

# Stored tables. ``flags`` lists the validation rules a row failed on insert; it is null for files without the column.

AREAS = TableSpec(
    "areas",
    {
        "id": "bigint",
        "code": "string",
        "name": "string",
        "level": "int",
        "pcode": "string",
        "create_time": "timestamp_ntz",
        "flags": "string",
    },
    key=("code",),
    id_column="id",
    stamp_column="create_time",
    required=("code", "name", "level"),
    blank_by_default=("pcode",),
    max_lengths={"code": 12, "name": 15, "pcode": 12},
)

WEATHER_DAILY = TableSpec(
    "weather_daily",
    {
        "id": "bigint",
        "area_name": "string",
        "wdate": "date",
        "max_temp": "int",
        "min_temp": "int",
        "weather": "string",
        "wind": "string",
        "update_time": "timestamp_ntz",
        "flags": "string",
    },
    key=("area_name", "wdate"),
    time_column="wdate",
    id_column="id",
    stamp_column="update_time",
    required=("area_name", "wdate"),
    max_lengths={"area_name": 31, "weather": 31, "wind": 31},
    clustered=True,
    file_options=SMALL_ROW_GROUPS,
)

WEATHER_HOURLY = TableSpec(
    "weather_hourly",
    {
        "id": "bigint",
        **HOURLY_FIELDS,
        "create_time": "timestamp_ntz",
        "flags": "string",
    },
    key=("area", "obs_time"),
    time_column="obs_time",
    id_column="id",
    stamp_column="create_time",
    required=("area", "obs_time", "source"),
    max_lengths={"area": 31, "code": 12, "wind": 4, "weather": 31, "source": 1},
    clustered=True,
    file_options=SMALL_ROW_GROUPS,
)

STATIONS = TableSpec(
    "stations",
    {
        "id": "bigint",
        "station_name": "string",
        "pname": "string",
        "city_name": "string",
        "adname": "string",
        "address": "string",
        "adcode": "string",
        "longitude": "decimal(9,6)",
        "latitude": "decimal(9,6)",
        "remark": "string",
        "update_time": "timestamp_ntz",
        "flags": "string",
    },
    key=("station_name",),
    id_column="id",
    stamp_column="update_time",
    required=("station_name",),
    blank_by_default=("pname", "city_name", "adname", "address", "adcode", "remark"),
    max_lengths={
        "station_name": 7,
        "pname": 15,
        "city_name": 15,
        "adname": 15,
        "address": 255,
        "adcode": 12,
        "remark": 255,
    },
)

STORED_TABLES = (AREAS, WEATHER_DAILY, WEATHER_HOURLY, STATIONS)

# ``digest`` is a hash of ``detail``. It distinguishes errors at the same position in successive versions of a file.
QUARANTINE = TableSpec(
    "quarantine",
    {
        "job": "string",
        "feed": "string",
        "record_id": "bigint",
        "position": "bigint",
        "reason": "string",
        "detail": "string",
        "path": "string",
        "digest": "bigint",
    },
    key=("feed", "record_id", "position", "reason", "digest"),
)

# Landed data: raw responses, whole files, and the name lists that configure the jobs.

_RESPONSE_FIELDS = {"status": "int", "body": "string", "fetched_at": "timestamp_ntz"}

WEB_PAGES = TableSpec(
    "web_pages",
    {
        "page_id": "bigint",
        "kind": "string",
        "area_name": "string",
        "month_start": "date",
        **_RESPONSE_FIELDS,
    },
    id_column="page_id",
)
ARCHIVE_FILES = TableSpec(
    "archive_files",
    {
        "file_id": "bigint",
        "city": "string",
        "month_start": "date",
        "body": "string",
        "fetched_at": "timestamp_ntz",
    },
    id_column="file_id",
)
CURRENT_REPLIES = TableSpec(
    "current_replies",
    {"reply_id": "bigint", "location_id": "string", **_RESPONSE_FIELDS},
    id_column="reply_id",
)
PLACE_REPLIES = TableSpec(
    "place_replies",
    {"reply_id": "bigint", "keywords": "string", **_RESPONSE_FIELDS},
    id_column="reply_id",
)
SAVED_FILES = TableSpec(
    "saved_files",
    {"file_id": "bigint", "kind": "string", "body": "string"},
    id_column="file_id",
)
CITY_CATALOG = TableSpec(
    "city_catalog",
    {
        "location_id": "string",
        "location_name_zh": "string",
        "latitude": "double",
        "longitude": "double",
    },
)
NAME_LISTS = TableSpec(
    "name_lists",
    {"entry_id": "bigint", "list_name": "string", "name": "string", "detail": "string"},
    id_column="entry_id",
)
HANZI_READINGS = TableSpec("readings", {"hanzi": "string", "reading": "string"})

# Seed tables: the city catalog and the station list, with one row per imported CSV record.

CATALOG_SEED = TableSpec(
    "seeds/city_catalog",
    {"record_no": "bigint", **CITY_CATALOG.columns, "repeated": "boolean"},
)
STATION_SEED = TableSpec(
    "seeds/station_list",
    {
        "record_no": "bigint",
        "station_name": "string",
        "city_name": "string",
        "repeated": "boolean",
    },
)
