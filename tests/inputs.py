"""Builders for small test inputs. All places, pages and API responses in the tests are synthetic."""

from __future__ import annotations

import json
from collections.abc import Iterable
from datetime import date, datetime
from functools import cache
from pathlib import Path
from zoneinfo import ZoneInfo

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from skyledger import schemas
from skyledger.settings import RunSettings

TODAY = date(2013, 3, 15)
SETTINGS = RunSettings(today=TODAY, history_start=date(2013, 1, 1))
STRICT_SETTINGS = RunSettings(today=TODAY, history_start=date(2013, 1, 1), strict=True)
JANUARY, FEBRUARY, MARCH = (date(2013, month, 1) for month in (1, 2, 3))
FETCHED_AT = datetime(2013, 3, 14, 12)

TABLES = (
    *schemas.STORED_TABLES,
    schemas.WEB_PAGES,
    schemas.ARCHIVE_FILES,
    schemas.CURRENT_REPLIES,
    schemas.PLACE_REPLIES,
    schemas.SAVED_FILES,
    schemas.CITY_CATALOG,
    schemas.NAME_LISTS,
    schemas.HANZI_READINGS,
)
_COLUMN_DEFAULTS = {
    "status": 200,
    "source": "0",
    "fetched_at": FETCHED_AT,
    "create_time": FETCHED_AT,
    "update_time": FETCHED_AT,
}


@cache
def _arrow_schema(ddl: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(ddl))


def arrow_table(ddl: str, rows: Iterable[tuple]) -> pa.Table:
    schema = _arrow_schema(ddl)
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def write_table(path: Path, spec: schemas.TableSpec, rows: Iterable[dict]) -> None:
    """Write rows to Parquet, assigning sequential ids and filling omitted columns with neutral defaults."""
    defaults = {**_COLUMN_DEFAULTS, **dict.fromkeys(spec.blank_by_default, "")}
    records = [
        {**defaults, str(spec.id_column): row_id, **row}
        for row_id, row in enumerate(rows, 1)
    ]
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(records, _arrow_schema(spec.ddl)), path)


def write_tables(directory: Path, tables: dict[str, list[dict]]) -> None:
    assert set(tables) <= {spec.name for spec in TABLES}
    for spec in TABLES:
        write_table(directory / f"{spec.name}.parquet", spec, tables.get(spec.name, []))


def listed(list_name: str, *names: str) -> list[dict]:
    return [{"list_name": list_name, "name": name} for name in names]


def city(code: str, name: str, **overrides) -> dict:
    return {"code": code, "name": name, "level": 2, **overrides}


def index_page(**slugs: str) -> dict:
    links = "".join(
        f'<li><a href="/{slug}/index.html">{name}</a></li>'
        for name, slug in slugs.items()
    )
    return {
        "kind": "index",
        "body": f'<div class="tablebox"><table><tr><td><ul>{links}</ul></td></tr></table></div>',
    }


def day_list_html(items: str) -> str:
    opening_tags = '<div class="main clearfix"><div class="main_left inleft"><div class="tian_three">'
    return f"<html><body>{opening_tags}<ul>{items}</ul></div></div></div></body></html>"


def daily_page(area: str, month: date, *days: tuple, **overrides) -> dict:
    """Build a page of daily weather for one month. Each day is a tuple of cell values."""
    items = "".join(
        "<li>" + "".join(f"<div>{cell}</div>" for cell in day) + "</li>" for day in days
    )
    return {
        "kind": "daily",
        "area_name": area,
        "month_start": month,
        "body": day_list_html(items),
        **overrides,
    }


def observation(time: datetime, **fields) -> dict:
    return {
        "valid_time_gmt": int(
            time.replace(tzinfo=ZoneInfo("Asia/Shanghai")).timestamp()
        ),
        **fields,
    }


def archive_file(name: str, month: date, *observations: object, **overrides) -> dict:
    return {
        "city": name,
        "month_start": month,
        "body": json.dumps({"observations": observations}),
        **overrides,
    }


def poll(location: str, time: str, now: dict | None = None, **overrides) -> dict:
    measurements = {
        "temp": "20",
        "feelsLike": "19",
        "dew": "5",
        "humidity": "40",
        "wind360": "90",
        "windSpeed": "7",
    }
    conditions = {
        "obsTime": time,
        **measurements,
        "precip": "0.5",
        "windDir": "E",
        "text": "Clear",
        **(now or {}),
    }
    return {
        "location_id": location,
        "body": json.dumps({"code": "200", "now": conditions}),
        **overrides,
    }


def candidate(name: str | None, typecode: str | None = "150200", **overrides) -> dict:
    return {
        "name": name,
        "typecode": typecode,
        "adcode": "110101",
        "location": "113.25,22.5",
        **overrides,
    }


def search(keywords: str, *candidates: dict, **overrides) -> dict:
    return {"keywords": keywords, "body": json.dumps({"pois": candidates}), **overrides}


def node(
    code: str | None, name: str | None, level: int | None, *children: dict, **overrides
) -> dict:
    return {
        "code": code,
        "name": name,
        "level": level,
        "children": children,
        **overrides,
    }


def saved_file(kind: str, content: object) -> dict:
    return {
        "kind": kind,
        "body": (
            content
            if isinstance(content, str)
            else json.dumps(content, ensure_ascii=False)
        ),
    }
