"""Queries on the daily history and its source pages."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit

from skyledger.analytics import crosswalk, daily_gaps, daily_text
from skyledger.feeds import pages
from skyledger.jobs import daily, planning
from skyledger.jobs.sync import sync_table
from skyledger.models.similar_areas import nearest_areas, similar_areas
from skyledger.operators.keys import count_by_key
from skyledger.plans.daily import FULL, compute_area_coverage, get_months_to_check
from skyledger.queries.trial import DEFAULT_SETTINGS, create_sandbox
from skyledger.schemas import AREAS, FINISHED_AREAS, WEATHER_DAILY, WEATHER_HOURLY
from skyledger.settings import RunSettings
from skyledger.sources.database import Database
from skyledger.sources.dataset import Dataset, Source


def daily_request_plan(
    spark: SparkSession, source: Source, settings: RunSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """List the monthly pages to fetch in full and incremental runs, limited to months with missing days."""
    return planning.plan_daily_pages(*create_sandbox(spark, source), settings)


def daily_full_backfill(
    spark: SparkSession, source: Source, settings: RunSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Run a full backfill of the unfinished areas and return the appended rows."""
    return daily.backfill_history(*create_sandbox(spark, source), settings).rows


def daily_incremental_update(
    spark: SparkSession, source: Source, settings: RunSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Run an incremental load and return the rows appended for the previous and current month."""
    return daily.update_recent_months(*create_sandbox(spark, source), settings).rows


def daily_backfill_resume(
    spark: SparkSession, source: Source, settings: RunSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Simulate a backfill that fails after writing its rows but before updating its ledger, then rerun it.

    Returns each allowlisted area's row counts before and after, and its state: skipped, finished or open.
    """
    landed, warehouse = create_sandbox(spark, source)
    table = warehouse.table(WEATHER_DAILY)
    ledger = warehouse.ledger(FINISHED_AREAS)
    counts_before = count_by_key(table.read(), ["area_name"]).toDF(
        "area_name", "rows_before"
    )
    skipped_areas = ledger.names("area_name").withColumn("state_before", lit("skipped"))

    daily.backfill_missing_days(landed, warehouse, settings, FULL)
    daily.backfill_history(landed, warehouse, settings)

    counts_after = count_by_key(table.read(), ["area_name"]).toDF(
        "area_name", "rows_after"
    )
    finished_areas = ledger.names("area_name").withColumn(
        "state_after", lit("finished")
    )
    areas = daily.get_allowlisted_areas(landed)
    for df in (counts_before, counts_after, skipped_areas, finished_areas):
        areas = areas.join(df, "area_name", "left")
    state = coalesce("state_before", "state_after", lit("open"))
    return areas.select(
        "area_name", "rows_before", "rows_after", state.alias("state")
    ).fillna(0)


def daily_database_sync(
    spark: SparkSession, source: Source, first_sync: date = date(2013, 1, 1)
) -> DataFrame:
    """Sync the rows stored before ``first_sync``, then all rows, and return the database's daily table.

    Uses the database configured in ``spark.skyledger.jdbc.*``, or else a fresh embedded one in a local session.
    In both cases it writes to a new table, separate from the one that ``sync-database`` maintains.
    """
    database = Database.for_trial(spark)
    daily_df = Dataset.of(spark, source).table(WEATHER_DAILY)
    sync_table(
        WEATHER_DAILY, daily_df.filter(col("update_time") < first_sync), database
    )
    return sync_table(WEATHER_DAILY, daily_df, database).rows


def daily_page_items(spark: SparkSession, source: Source) -> DataFrame:
    """Parse each day on the landed monthly pages into a typed row, including days that are already stored."""
    items = pages.parse_page_items(Dataset.of(spark, source).pages("daily"))
    return items.select("page_id", "item_no", *WEATHER_DAILY.data_columns)


def index_city_links(spark: SparkSession, source: Source) -> DataFrame:
    """Extract area names and URL slugs from the history site's index pages."""
    return pages.extract_index_links(Dataset.of(spark, source).pages("index"))


def daily_missing_days(
    spark: SparkSession, source: Source, settings: RunSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """List the days up to today that are missing from each tracked area's history."""
    return daily_gaps.missing_days(
        _compute_full_coverage(Dataset.of(spark, source), settings)
    )


def daily_month_coverage(
    spark: SparkSession, source: Source, settings: RunSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Report stored, missing and duplicate days per tracked area and month."""
    return daily_gaps.build_coverage_report(
        _compute_full_coverage(Dataset.of(spark, source), settings)
    )


def daily_gap_runs(
    spark: SparkSession, source: Source, settings: RunSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Group missing days into contiguous ranges to distinguish short gaps from outages and stalled areas."""
    coverage = _compute_full_coverage(Dataset.of(spark, source), settings)
    return daily_gaps.find_gap_ranges(
        coverage, settings.history_start.replace(day=1), settings.today
    )


def daily_fill_report(
    spark: SparkSession, source: Source, settings: RunSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Report per area and month how many missing days the landed pages can fill and how many remain."""
    landed = Dataset.of(spark, source)
    return daily_gaps.preview_fill_report(
        _compute_full_coverage(landed, settings).filter("missing_set != 0"),
        landed.pages("daily"),
    )


def daily_range_extract(
    spark: SparkSession,
    source: Source,
    first: date = date(2012, 2, 1),
    last: date = date(2012, 4, 30),
) -> DataFrame:
    """Extract the tracked areas' rows for a date range from a copy of the history compacted by month and area."""
    landed, warehouse = create_sandbox(spark, source)
    warehouse.table(WEATHER_DAILY).compact()
    return daily.extract_days(
        warehouse, landed.names("daily_areas", "area_name"), first, last
    ).drop("flags")


def daily_page_revisions(spark: SparkSession, source: Source) -> DataFrame:
    """Find stored temperatures that differ from the latest landed pages; loads never update existing days."""
    landed = Dataset.of(spark, source)
    return daily_gaps.find_page_revisions(
        landed.pages("daily"), landed.table(WEATHER_DAILY)
    )


def daily_neighbour_screening(spark: SparkSession, source: Source) -> DataFrame:
    """Find temperature outliers relative to other areas in the same province, such as values missing a digit."""
    _, warehouse = create_sandbox(spark, source)
    return daily.publish_temperature_outliers(warehouse)


def daily_gap_fill(spark: SparkSession, source: Source) -> DataFrame:
    """Linearly interpolate temperatures across gaps of up to a week."""
    return daily_gaps.interpolate_short_gaps(
        Dataset.of(spark, source).table(WEATHER_DAILY)
    )


def daily_fill_from_hourly(
    spark: SparkSession, source: Source, settings: RunSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Derive temperatures for missing days from the city's hourly observations, where these span the whole day."""
    data = Dataset.of(spark, source)
    missing_days = daily_gaps.missing_days(_compute_full_coverage(data, settings))
    return crosswalk.derive_daily_from_hourly(
        missing_days, data.table(WEATHER_HOURLY), data.table(AREAS)
    )


def daily_fill_from_similar(
    spark: SparkSession,
    source: Source,
    settings: RunSettings = DEFAULT_SETTINGS,
    exact: bool = False,
) -> DataFrame:
    """Impute temperatures for missing days from the most similar areas, regardless of gap length."""
    data = Dataset.of(spark, source)
    daily_df = data.table(WEATHER_DAILY)
    donor_areas = nearest_areas(daily_df) if exact else similar_areas(daily_df)
    return daily_gaps.impute_from_donor_areas(
        daily_gaps.missing_days(_compute_full_coverage(data, settings)),
        daily_df,
        donor_areas,
    )


def daily_text_decode(spark: SparkSession, source: Source) -> DataFrame:
    """Parse each day's free-text weather and wind into typed columns for filtering and aggregation."""
    return daily_text.parse_weather_text(Dataset.of(spark, source).table(WEATHER_DAILY))


def _compute_full_coverage(data: Dataset, settings: RunSettings) -> DataFrame:
    areas = data.names("daily_areas", "area_name")
    return compute_area_coverage(
        areas,
        data.table(WEATHER_DAILY),
        get_months_to_check(FULL, settings),
        settings.today,
    )
