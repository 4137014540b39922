"""Greedy set cover over a table of site-client links.

Each step selects the site with the most uncovered clients, breaking ties by lowest site. Connected components are
independent, so each is solved in a single task regardless of its diameter. A component too large for one task is
reduced by parallel passes, which select the same sites as the sequential algorithm, until it splits.
"""

from __future__ import annotations

import heapq
import sys
from collections import defaultdict

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, col, count, lit, struct, xxhash64

from skyledger.operators.frames import union_all
from skyledger.operators.graph import connected_components
from skyledger.operators.lookup import Lookup, fits_broadcast, estimate_row_bytes
from skyledger.session import checkpoint_and_measure, checkpoint_as_table

TASK_LINKS = 1_000_000
# Number of parallel passes before connected components are recomputed.
PASSES_AT_ONCE = 8

cloudpickle.register_pickle_by_value(sys.modules[__name__])


def greedy_set_cover(links: DataFrame, max_task_links: int = TASK_LINKS) -> DataFrame:
    """Return a small set of ``site`` values that covers every ``client``, with no redundant sites.

    ``links`` must be distinct. Clients with identical site sets are merged before any link is checkpointed.
    ``max_task_links`` limits the links solved in one task; it affects the execution plan but not the result.
    """
    links = checkpoint_as_table(_merge_clients(links))
    pending_df = links
    selected_dfs = [links.select("site").limit(0)]
    while link_count := pending_df.count():
        sized_df = (
            _with_components(pending_df)
            if link_count > max_task_links
            else pending_df.selectExpr("*", "0 component", "0 size")
        )
        solved_df = (
            sized_df.filter(col("size") <= max_task_links)
            .groupBy("component")
            .applyInArrow(_solve_components, selected_dfs[0].schema)
        )
        selected_dfs.append(solved_df)
        pending_df = sized_df.filter(col("size") > max_task_links).select(
            *links.columns
        )
        for _ in range(PASSES_AT_ONCE if link_count > max_task_links else 0):
            gains_df = pending_df.groupBy("site").agg(
                (-F.sum("weight")).alias("turn"), count("*").alias("clients")
            )
            if not (best_sites := _leaders(pending_df, gains_df)):
                break
            selected_dfs.append(best_sites.rows)
            covered_df = best_sites.join(pending_df, "client", "left_semi").select(
                "client"
            )
            pending_df = checkpoint_as_table(
                pending_df.join(covered_df, "client", "left_anti")
            )

    cover_df = checkpoint_as_table(
        Lookup.of(union_all(selected_dfs), "site").join(links, "client", "left_semi")
    )
    while redundant_sites := _leaders(cover_df, _find_redundant_sites(cover_df)):
        cover_df = checkpoint_as_table(
            redundant_sites.join(cover_df, "client", "left_anti")
        )
    return cover_df.select("site").distinct()


def _merge_clients(links: DataFrame) -> DataFrame:
    """Deduplicate clients by a 128-bit hash of their site set, adding the number merged as ``weight``."""
    hash_exprs = (
        bit_xor(xxhash64(lit(half), "site")).alias(half) for half in ("low", "high")
    )
    by_site_set = links.groupBy("client").agg(*hash_exprs).groupBy("low", "high")
    merged_df = by_site_set.agg(
        F.min("client").alias("client"), count("*").alias("weight")
    ).drop("low", "high")
    return Lookup.of(merged_df, "client").join(links.select("client", "site"), "site")


def _with_components(links: DataFrame) -> DataFrame:
    """Add each link's connected ``component`` and the component's link count as ``size``."""
    hub_lookup = Lookup.of(
        links.groupBy("client").agg(F.min("site").alias("hub")), "client"
    )
    edges_df = (
        hub_lookup.join(links, "site").selectExpr("hub as a", "site as b").distinct()
    )
    component_lookup = Lookup.of(
        connected_components(edges_df).withColumnRenamed("node", "site"), "site"
    )
    labelled_df = component_lookup.join(links, "client")
    size_lookup = Lookup.of(
        labelled_df.groupBy("component").agg(count("*").alias("size")), "component"
    )
    return checkpoint_as_table(size_lookup.join(labelled_df, "client"))


def _solve_components(links: pa.Table) -> pa.Table:
    """Run lazy greedy set cover on whole components.

    Gains never increase, so a site's gain is recomputed only when it reaches the top of the heap.
    """
    clients_by_site = defaultdict(list)
    uncovered_weights = {}
    selected_sites = []
    for client, site, weight in zip(
        *(links[name].to_pylist() for name in ("client", "site", "weight")), strict=True
    ):
        clients_by_site[site].append(client)
        uncovered_weights[client] = weight

    def build_heap_entry(site: object) -> tuple[int, object]:
        return (
            -sum(uncovered_weights.get(client, 0) for client in clients_by_site[site]),
            site,
        )

    heap = sorted(map(build_heap_entry, clients_by_site))
    while uncovered_weights:
        updated_entry = build_heap_entry(heap[0][1])
        if updated_entry != heap[0]:
            heapq.heapreplace(heap, updated_entry)
            continue
        selected_sites.append(heapq.heappop(heap)[1])
        for client in clients_by_site[selected_sites[-1]]:
            uncovered_weights.pop(client, None)
    return pa.table({"site": pa.array(selected_sites, links["site"].type)})


def _find_redundant_sites(cover_df: DataFrame) -> DataFrame:
    """Return the sites whose clients are all covered by other sites too.

    The priority (``turn``) is a hash, so that chains of redundant sites are pruned in few passes.
    """
    coverage_df = cover_df.groupBy("client").agg(
        F.min("site").alias("site"), count("*").alias("sites")
    )
    sites_df = cover_df.groupBy("site").agg(
        xxhash64("site").alias("turn"), count("*").alias("clients")
    )
    return sites_df.join(
        coverage_df.filter("sites = 1").select("site").distinct(), "site", "left_anti"
    )


def _leaders(links: DataFrame, contenders: DataFrame) -> Lookup | None:
    """Return the candidate sites that rank first by ``turn`` for every one of their clients.

    No two returned sites share a client. Returns None if ``contenders`` is empty.
    """
    contenders, metrics = checkpoint_and_measure(
        contenders, checkpoint_as_table, size=F.sum(estimate_row_bytes(contenders))
    )
    if not metrics["size"]:
        return None
    can_broadcast = fits_broadcast(links.sparkSession, metrics["size"])
    candidates_df = Lookup(contenders, ("site",), can_broadcast).join(links, "client")
    best_site = F.min(struct("turn", "site", "clients")).alias("favourite")
    votes_df = (
        candidates_df.groupBy("client")
        .agg(best_site)
        .groupBy("favourite.site", "favourite.clients")
        .count()
    )
    return Lookup(
        checkpoint_as_table(votes_df.filter("count = clients").select("site")),
        ("site",),
        can_broadcast,
    )
