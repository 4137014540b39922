"""Load the administrative hierarchy and export the city slugs."""

from __future__ import annotations

from pyspark.sql import DataFrame

from skyledger.feeds.area_tree import (
    build_area_records,
    city_slugs,
    extract_province_cities,
)
from skyledger.jobs.loading import LoadResult, load_records
from skyledger.schemas import AREAS, HANZI_READINGS
from skyledger.settings import RunSettings
from skyledger.sources.dataset import Dataset
from skyledger.sources.files import write_json_object
from skyledger.sources.warehouse import Warehouse


def load_area_trees(
    landed: Dataset, warehouse: Warehouse, settings: RunSettings
) -> LoadResult:
    """Append nodes whose code is not yet in the table. IDs are assigned in post-order, children before their parent."""
    return load_records(
        "area_tree_load",
        build_area_records(landed.saved_files("area_tree")),
        AREAS,
        warehouse,
        settings,
    )


def export_city_slugs(landed: Dataset, provinces: DataFrame, path: str) -> DataFrame:
    """Write a city-to-slug JSON mapping for ``provinces``, matched by ``name``, to a new directory at ``path``."""
    cities = extract_province_cities(landed.saved_files("area_tree"), provinces)
    return write_json_object(city_slugs(cities, landed.table(HANZI_READINGS)), path)
