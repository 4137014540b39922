"""Command-line interface with subcommands for the jobs, streams and predefined queries."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date, datetime
from zoneinfo import ZoneInfo

from pyspark.sql import DataFrame, SparkSession

from skyledger import schemas, settings
from skyledger.analytics.screening import OUTLIER_THRESHOLD_DEGREES
from skyledger.feeds.hourly_csv import extract_data_lines
from skyledger.jobs import (
    areas,
    daily,
    folders,
    hourly,
    onboarding,
    planning,
    raw,
    review,
    seeds,
)
from skyledger.jobs.refresh import LOADS, refresh
from skyledger.jobs.sync import publish_tables, sync_table
from skyledger.operators.frames import union_all
from skyledger.plans.daily import MODES
from skyledger.queries.catalog import QUERIES
from skyledger.session import build_session
from skyledger.sources import files
from skyledger.sources.database import Database
from skyledger.sources.dataset import Dataset
from skyledger.sources.file_catalog import FileCatalog
from skyledger.sources.ledger import read_name_file
from skyledger.sources.table import Table
from skyledger.sources.warehouse import Warehouse
from skyledger.streaming import loads, monitors
from skyledger.streaming.delivery_log import DeliveryLog
from skyledger.streaming.inbox import StreamInput


@dataclass(frozen=True)
class RunContext:
    """The parsed arguments and the dataset, warehouse and settings built from them."""

    args: argparse.Namespace
    landed: Dataset
    warehouse: Warehouse
    settings: settings.RunSettings

    def csv_lines(self) -> DataFrame | None:
        """Return the lines of ``--hourly-csv`` if given, else of the landed CSV files, else ``None``."""
        if self.args.hourly_csv:
            catalog = self.warehouse.file_catalog("hourly_csv")
            return files.read_hourly_lines(
                self.landed.spark, self.args.hourly_csv, catalog
            )
        return (
            extract_data_lines(self.landed.saved_files("hourly_csv"))
            if self.landed.has(schemas.SAVED_FILES)
            else None
        )

    def required_csv_lines(self) -> DataFrame:
        if (lines := self.csv_lines()) is None:
            raise SystemExit(
                "there is no CSV to read: give --hourly-csv or land saved_files"
            )
        return lines

    def converted_csv(self) -> DataFrame:
        """Read typed rows from ``--hourly-csv``, which must be well formed, or else from the warehouse's CSV table."""
        if self.args.hourly_csv:
            return files.read_hourly_csv(self.landed.spark, self.args.hourly_csv)
        return self.warehouse.table(files.HOURLY_CSV).read()


JOBS: dict[str, tuple[str, Callable[[RunContext], object]]] = {
    "import-seeds": (
        "import the city catalogue and the station list from CSV, for all later plans and loads",
        lambda run: seeds.import_seeds(
            run.args.catalog, run.args.station_list, run.warehouse
        ),
    ),
    "plan-daily": (
        "request the monthly pages with missing days",
        lambda run: planning.plan_daily_pages(
            run.landed, run.warehouse, run.settings, run.args.mode or MODES
        ),
    ),
    "plan-archive": (
        "request the archive months and location pages that have not landed",
        lambda run: planning.plan_archive_months(
            run.landed, run.warehouse, run.settings
        ),
    ),
    "plan-refetch": (
        "request the months that the raw archive or a download folder lacks, without reading any payload",
        lambda run: planning.plan_archive_refetch(
            run.landed, run.warehouse, run.settings, run.args.folder
        ),
    ),
    "plan-current": (
        "request the current conditions of the tracked cities",
        lambda run: planning.plan_current_polls(
            run.landed, run.warehouse, run.settings
        ),
    ),
    "plan-stations": (
        "request the station searches that are still open",
        lambda run: planning.plan_station_searches(run.landed, run.warehouse),
    ),
    "plan-station-polls": (
        "choose the locations to poll as well, so that every station has an observed place nearby",
        lambda run: onboarding.plan_station_polls(
            run.landed, run.warehouse, run.args.radius_km
        ),
    ),
    "onboard-provinces": (
        "write the slug file of the chosen provinces and plan all weather feeds for their cities",
        lambda run: onboarding.onboard_provinces(
            run.landed, run.warehouse, run.settings, run.args.output
        ),
    ),
    "sync-archive-folder": (
        "load the new and changed files of a download folder into the hourly table",
        lambda run: folders.sync_archive_folder(
            run.args.root, run.warehouse, run.settings
        ),
    ),
    "store-payloads": (
        "merge the newly landed archive files into the raw archive",
        lambda run: raw.store_new_payloads(run.landed, run.warehouse, run.settings),
    ),
    "quarantine-failures": (
        "keep every failed response with its reason",
        lambda run: raw.quarantine_new_failures(run.landed, run.warehouse),
    ),
    "review-quarantine": (
        "trace each quarantined record to its file and line, and tell which downloads are still faulty",
        lambda run: review.review_quarantine(run.warehouse),
    ),
    "merge-csv": (
        "load the hourly CSV into the hourly table",
        lambda run: hourly.merge_csv(
            run.required_csv_lines(), run.warehouse, run.settings
        ),
    ),
    "archive-to-csv": (
        "convert the archive cities that the hourly CSV lacks",
        lambda run: hourly.append_archive_to_csv(
            run.landed, run.warehouse, run.settings, run.csv_lines()
        ),
    ),
    "export-csv": (
        "rewrite the hourly CSV with text quoted and numbers bare",
        lambda run: hourly.export_quoted_csv(
            run.required_csv_lines(), run.args.output, run.warehouse, run.settings
        ),
    ),
    "export-converted-csv": (
        "rewrite the output of archive-to-csv, or a well-formed --hourly-csv, with text quoted and numbers bare",
        lambda run: files.write_quoted_csv(run.converted_csv(), run.args.output),
    ),
    "export-slugs": (
        "write the JSON object from city to pinyin slug",
        lambda run: areas.export_city_slugs(
            run.landed, run.landed.names("provinces"), run.args.output
        ),
    ),
    "deduplicate-hourly": (
        "rewrite the hourly table with one row per area and time",
        lambda run: hourly.deduplicate(run.warehouse),
    ),
    "backfill-codes": (
        "fill in the city codes that hourly rows lack",
        lambda run: hourly.backfill_codes(run.warehouse),
    ),
    "extract-daily": (
        "write the history of the tracked areas, or of --daily-areas, between two dates as Parquet",
        lambda run: daily.extract_days(
            run.warehouse,
            run.landed.names("daily_areas", "area_name"),
            run.args.first,
            run.args.last,
        ).write.parquet(run.args.output),
    ),
    "screen-daily": (
        "set aside the daily temperatures that the rest of their province contradicts",
        lambda run: daily.publish_temperature_outliers(
            run.warehouse, run.args.threshold
        ),
    ),
}

TABLES = {spec.name: spec for spec in schemas.STORED_TABLES}
# Lists that can be supplied as plain-text files.
NAME_LISTS = (*schemas.ALLOWLISTS, "provinces")

STREAMS = {
    "daily-pages": lambda inbox, run: loads.fill_daily(
        inbox, run.warehouse, run.settings
    ),
    "archive-files": lambda inbox, run: loads.load_archive_files(
        inbox, run.warehouse, run.settings
    ),
    "polls": lambda inbox, run: loads.ingest_polls(
        inbox, run.landed, run.warehouse, run.settings
    ),
    "recent-polls": lambda inbox, run: loads.deduplicate_recent_polls(
        inbox, run.warehouse
    ),
    "archive-coverage": lambda inbox, run: monitors.track_archive_coverage(
        inbox, run.warehouse, run.settings
    ),
    "search-outcomes": lambda inbox, run: monitors.track_search_outcomes(
        inbox, run.warehouse
    ),
    "latest-conditions": lambda inbox, run: monitors.track_latest_conditions(
        inbox, run.warehouse
    ),
    "poll-health": lambda inbox, run: monitors.track_poll_health(inbox, run.warehouse),
    "poll-failures": lambda inbox, run: monitors.track_failures(inbox, run.warehouse),
}


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("skyledger").setLevel(logging.INFO)
    spark = build_session()
    landed = _open_landed_dataset(spark, args)
    run_settings = settings.RunSettings(
        today=args.today or datetime.now(ZoneInfo(args.time_zone)).date(),
        time_zone=args.time_zone,
        history_start=args.history_start,
        first_archive_year=args.archive_years[0],
        last_archive_year=args.archive_years[1],
        strict=args.strict,
    )
    args.command(
        RunContext(
            args, landed, Warehouse(spark, args.warehouse, origin=landed), run_settings
        )
    )


def _run_refresh(run: RunContext) -> None:
    for load in refresh(
        run.landed, run.warehouse, run.settings, run.args.job or tuple(LOADS)
    ):
        print(
            f"{load.job}: {load.target} has {load.rows_after} rows, {load.appended} of them new"
        )


def _run_sync(run: RunContext) -> None:
    spec = TABLES[run.args.table]
    result = sync_table(
        spec, run.warehouse.table(spec).read(), Database.from_session(run.landed.spark)
    )
    print(f"{spec.name}: {result.count} rows inserted")


def _run_publish(run: RunContext) -> None:
    tables = run.warehouse.over(run.landed)
    database = Database.from_session(run.landed.spark)
    for name, result in publish_tables(
        tables, database, run.warehouse, run.settings
    ).items():
        print(
            f"{name}: {result.inserted} rows inserted, {result.quarantined} quarantined"
        )


def _run_compact(run: RunContext) -> None:
    name = run.args.table
    table = (
        run.warehouse.table(TABLES[name])
        if name in TABLES
        else run.warehouse.ledger(name).lines
    )
    result = table.changing(Table.compact)
    print(
        f"{result.count} rows are now in {table.live_folders()[0]}; other write= folders can go"
    )


def _run_stream(run: RunContext) -> None:
    args = run.args
    checkpoint_dir = f"{run.warehouse.root}/progress/{run.args.name}"
    inbox = StreamInput(
        run.landed.spark,
        args.inbox,
        checkpoint_dir,
        args.interval,
        args.files_per_batch,
        args.logged,
    )
    STREAMS[args.name](inbox, run).awaitTermination()


def _run_announce(run: RunContext) -> None:
    print(
        f"delivery {DeliveryLog(run.landed.spark, run.args.inbox).announce(*run.args.paths)}"
    )


def _run_query(run: RunContext) -> None:
    query = QUERIES[run.args.name]
    query_kwargs = (
        {"settings": run.settings}
        if "settings" in inspect.signature(query).parameters
        else {}
    )
    result = query(run.landed.spark, run.warehouse.over(run.landed), **query_kwargs)
    if run.args.output:
        result.write.parquet(run.args.output)
    else:
        result.show(truncate=40)


def _open_landed_dataset(spark: SparkSession, args: argparse.Namespace) -> Dataset:
    """Open the data folder, overriding its tables and lists with imported seeds and files given on the command line."""
    warehouse = Warehouse(spark, args.warehouse)

    def get_file_catalog(name: str) -> FileCatalog | None:
        return None if args.command is _run_query else warehouse.file_catalog(name)

    landed = warehouse.seeded(Dataset(spark, args.data))
    if args.archive_folders:
        archive = files.read_archive_folders(
            spark, args.archive_folders, get_file_catalog(folders.ARCHIVE_CATALOG)
        )
        landed = landed.with_table(schemas.ARCHIVE_FILES, archive)
    if args.catalog_csv:
        landed = landed.with_table(
            schemas.CITY_CATALOG, files.read_catalog_csv(spark, args.catalog_csv)
        )
    if args.station_list_csv:
        landed = landed.with_list(
            "station_list", files.read_station_list_csv(spark, args.station_list_csv)
        )
    if args.rejected_names:
        landed = landed.with_list(
            schemas.REJECTED_STATIONS, read_name_file(spark, args.rejected_names)
        )
    for name in NAME_LISTS:
        if path := getattr(args, name):
            landed = landed.with_list(name, files.read_name_list(spark, path))
    if args.city_slugs:
        landed = landed.with_list(
            "archive_cities",
            files.slugs_to_list_entries(files.read_json_object(spark, args.city_slugs)),
        )
    paths = {"area_tree": args.area_trees, "station_dump": args.station_dumps}
    if saved_dfs := [
        _saved(spark, path, kind, get_file_catalog(kind))
        for kind, path in paths.items()
        if path
    ]:
        if landed.has(schemas.SAVED_FILES):
            saved_dfs.append(landed.table(schemas.SAVED_FILES))
        landed = landed.with_table(schemas.SAVED_FILES, union_all(saved_dfs))
    return landed


def _saved(
    spark: SparkSession, path: str, kind: str, catalog: FileCatalog | None
) -> DataFrame:
    if path.endswith(".jsonl"):
        return files.read_saved_lines(spark, path, kind, catalog)
    if kind == "area_tree":
        return files.read_tree_blocks(spark, path, catalog)
    return files.read_saved_files(spark, path, kind, catalog)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="skyledger", description="Build and query weather and station tables."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    common = _build_common_parser()

    def add_command(
        name: str, summary: str, command: Callable[[RunContext], object]
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=summary, description=summary, parents=[common]
        )
        subparser.set_defaults(command=command)
        return subparser

    refresh_parser = add_command("refresh", "run the loads in order", _run_refresh)
    refresh_parser.add_argument(
        "--job",
        action="append",
        choices=LOADS,
        help="run only this load; may be repeated",
    )

    job_parsers = {
        name: add_command(name, summary, command)
        for name, (summary, command) in JOBS.items()
    }
    job_parsers["import-seeds"].add_argument(
        "catalog", help="CSV with Location_ID and Location_Name_ZH"
    )
    job_parsers["import-seeds"].add_argument(
        "station_list", help="CSV with station_name and city_name"
    )
    job_parsers["sync-archive-folder"].add_argument(
        "root", help="the folder of <city>/<year>-<month>.json"
    )
    job_parsers["plan-refetch"].add_argument(
        "--folder", help="the root of sync-archive-folder; default: the raw archive"
    )
    job_parsers["screen-daily"].add_argument(
        "--threshold", type=float, default=OUTLIER_THRESHOLD_DEGREES, help="in degrees"
    )
    job_parsers["plan-daily"].add_argument(
        "--mode", action="append", choices=MODES, help="default: both"
    )
    job_parsers["plan-station-polls"].add_argument("--radius-km", type=int, default=100)
    for bound in ("first", "last"):
        job_parsers["extract-daily"].add_argument(
            bound, type=date.fromisoformat, help="a date, itself included"
        )
    for name in (
        "export-csv",
        "export-converted-csv",
        "export-slugs",
        "extract-daily",
        "onboard-provinces",
    ):
        job_parsers[name].add_argument(
            "--output", required=True, help="a folder that does not exist yet"
        )

    sync_parser = add_command(
        "sync-database",
        "insert a table's missing rows into the database in spark.skyledger.jdbc.*",
        _run_sync,
    )
    sync_parser.add_argument("table", choices=TABLES)
    add_command(
        "publish-database",
        "create and fill all four tables there, with primary keys and lengths",
        _run_publish,
    )
    compact_parser = add_command(
        "compact", "rewrite a table or ledger into one folder", _run_compact
    )
    compact_parser.add_argument("table", choices=[*TABLES, *schemas.LEDGERS])

    stream_parser = add_command("stream", "process files as they land", _run_stream)
    stream_parser.add_argument("name", choices=STREAMS)
    stream_parser.add_argument(
        "--inbox", required=True, help="the folder in which Parquet files land"
    )
    stream_parser.add_argument(
        "--interval", help="keep running and look this often, such as '1 minute'"
    )
    discovery_group = stream_parser.add_mutually_exclusive_group()
    discovery_group.add_argument(
        "--logged",
        action="store_true",
        help="follow the announced deliveries; list nothing else",
    )
    discovery_group.add_argument("--files-per-batch", type=int)
    announce_parser = add_command(
        "announce",
        "tell the streams that follow an inbox's log about finished files",
        _run_announce,
    )
    announce_parser.add_argument("--inbox", required=True)
    announce_parser.add_argument(
        "paths",
        nargs="+",
        help="Parquet files or folders of them, relative to the inbox",
    )

    query_parser = add_command(
        "query", "run a ready-made query; the warehouse is only read", _run_query
    )
    query_parser.formatter_class = argparse.RawDescriptionHelpFormatter
    query_parser.epilog = "\n".join(
        f"{name}\n    {inspect.getdoc(query).splitlines()[0]}"
        for name, query in QUERIES.items()
    )
    query_parser.add_argument(
        "name", choices=QUERIES, metavar="NAME", help="one of the queries listed below"
    )
    query_parser.add_argument(
        "--output",
        help="write Parquet to this new folder instead of showing the first rows",
    )
    return parser


def _build_common_parser() -> argparse.ArgumentParser:
    common = argparse.ArgumentParser(add_help=False)
    common.add_argument(
        "--data", required=True, help="the folder of landed tables and lists; only read"
    )
    common.add_argument(
        "--warehouse", required=True, help="the folder that the jobs write to"
    )
    common.add_argument(
        "--today", type=date.fromisoformat, help="default: the date in the time zone"
    )
    common.add_argument("--time-zone", default=settings.TIME_ZONE)
    common.add_argument(
        "--history-start", type=date.fromisoformat, default=settings.HISTORY_START
    )
    default_years = (settings.FIRST_ARCHIVE_YEAR, settings.LAST_ARCHIVE_YEAR)
    common.add_argument(
        "--archive-years",
        type=int,
        nargs=2,
        default=default_years,
        metavar=("FIRST", "LAST"),
    )
    common.add_argument(
        "--strict",
        action="store_true",
        help="fail on bad input instead of quarantining it",
    )
    file_group = common.add_argument_group("loose files")
    file_group.add_argument(
        "--archive-folders", metavar="ROOT", help="ROOT/<city>/<year>-<month>.json"
    )
    file_group.add_argument(
        "--area-trees",
        metavar="PATH",
        help="JSON arrays of nested areas, or *.jsonl of roots",
    )
    file_group.add_argument(
        "--station-dumps",
        metavar="PATH",
        help="JSON objects from a station name to its candidates",
    )
    file_group.add_argument("--hourly-csv", metavar="PATH", help="unquoted hourly CSV")
    file_group.add_argument(
        "--catalog-csv",
        metavar="PATH",
        help="CSV with location_id and location_name_zh",
    )
    file_group.add_argument(
        "--station-list-csv", metavar="PATH", help="CSV with station_name and city_name"
    )
    file_group.add_argument(
        "--rejected-names",
        metavar="PATH",
        help="station names not to search for, one per line",
    )
    for name in NAME_LISTS:
        file_group.add_argument(
            f"--{name.replace('_', '-')}",
            metavar="PATH",
            help=f"the list {name}, one name per line",
        )
    file_group.add_argument(
        "--city-slugs",
        metavar="PATH",
        help="the output of export-slugs, as the list archive_cities",
    )
    return common
