"""Load railway stations from search responses and saved dumps."""

from __future__ import annotations

from pyspark.sql import DataFrame

from skyledger.feeds import places
from skyledger.feeds.records import build_failed_response_records
from skyledger.jobs.loading import LoadResult, load_records
from skyledger.operators.frames import union_all
from skyledger.operators.lookup import Lookup
from skyledger.plans.stations import plan_pending_searches
from skyledger.schemas import PLACE_REPLIES, REJECTED_STATIONS, STATIONS
from skyledger.session import checkpoint
from skyledger.settings import RunSettings
from skyledger.sources.dataset import Dataset
from skyledger.sources.warehouse import Warehouse


def get_pending_searches(landed: Dataset, warehouse: Warehouse) -> DataFrame:
    """Return the searches on the work list that are neither stored nor rejected."""
    rejected = warehouse.ledger(REJECTED_STATIONS).names("keywords")
    return plan_pending_searches(
        landed.entries("station_list"), warehouse.table(STATIONS).read(), rejected
    )


def geocode_stations(
    landed: Dataset, warehouse: Warehouse, settings: RunSettings
) -> LoadResult:
    """Append the stations matched by pending searches, then add unmatched searches to the reject ledger.

    A search with only failed responses stays pending. If two searches match the same station, the
    one earlier on the work list takes precedence.
    """
    searches = _build_search_lookup(landed, warehouse)
    responses = checkpoint(_get_search_replies(searches, landed))
    outcomes = checkpoint(places.search_outcomes(responses))
    geocoded = places.build_geocoded_records(
        searches.join(outcomes, "keywords"), "entry_id"
    )
    records = union_all(
        [geocoded, build_failed_response_records(responses, PLACE_REPLIES)]
    )
    result = load_records(
        "station_geocode", records, STATIONS, warehouse, settings, order=["entry_id"]
    )
    warehouse.ledger(REJECTED_STATIONS).add(
        places.find_unmatched_searches(outcomes).select("keywords")
    )
    return result


def reject_unmatched_searches(landed: Dataset, warehouse: Warehouse) -> DataFrame:
    """Update only the reject ledger and return the newly rejected ``keywords`` with their ``reason``."""
    responses = _get_search_replies(_build_search_lookup(landed, warehouse), landed)
    unmatched = checkpoint(
        places.find_unmatched_searches(places.search_outcomes(responses))
    )
    warehouse.ledger(REJECTED_STATIONS).add(unmatched.select("keywords"))
    return unmatched


def load_dumps(
    landed: Dataset, warehouse: Warehouse, settings: RunSettings
) -> LoadResult:
    """Append stations from saved dumps of search candidates, skipping names that are already stored."""
    records = places.build_dump_records(landed.saved_files("station_dump"))
    return load_records("station_dump_load", records, STATIONS, warehouse, settings)


def _build_search_lookup(landed: Dataset, warehouse: Warehouse) -> Lookup:
    return Lookup.of(
        get_pending_searches(landed, warehouse).select("keywords", "entry_id"),
        "keywords",
    )


def _get_search_replies(searches: Lookup, landed: Dataset) -> DataFrame:
    return places.with_candidates(
        searches.join(landed.bodies(PLACE_REPLIES), "reply_id", "left_semi")
    )
