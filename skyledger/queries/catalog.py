"""Registry of built-in queries by name, used by the CLI."""

from __future__ import annotations

import inspect

from skyledger.queries import (
    areas,
    climate,
    daily,
    feeds,
    hourly,
    stations,
    streams,
    warehouse,
)

QUERIES = {
    name: function
    for module in (daily, feeds, hourly, areas, stations, warehouse, climate, streams)
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
