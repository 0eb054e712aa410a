"""Link matching members within arbitrarily large groups without materializing all pairs."""

import math
from collections.abc import Callable
from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    ceil,
    coalesce,
    col,
    explode,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from stumpline.llm.tasks import Columns, map_groups
from stumpline.sources.scratch import Scratch

# Takes a block of members and returns a function that filters candidate row indices to those matching a given row.
Matcher = Callable[[pa.Table], Callable[[int, np.ndarray], np.ndarray]]


class LinkResult(NamedTuple):
    """The (``node``, ``parent``) links and, in ``crowd``, every ``node`` of groups whose links may be incomplete."""

    links: DataFrame
    crowd: DataFrame


def link_groups(
    members: DataFrame,
    matcher: Matcher,
    scratch: Scratch,
    name: str,
    max_unmatched_blocks: float = math.inf,
) -> LinkResult:
    """Return links that yield the same connected components as all matching pairs within groups.

    ``members`` must have ``group``, ``node``, ``centrality``, ``load`` and any columns ``matcher``
    needs; it is read several times. ``load`` is the fraction of one task's block that a member takes up.

    A group too large for one block is hash-partitioned into several, and its most central member is
    replicated to each as a hub. Members connected to the hub within their block are connected across
    blocks, so even a huge group of near-duplicates takes linear work. Only the unmatched members
    (those not connected to the hub, flagged ``stray``) are then compared against every block. This
    is also linear as long as they fit in ``max_unmatched_blocks`` blocks. Groups over that limit are
    returned in full in ``crowd``, so the caller can run a fallback search.
    """
    hub = F.max(struct("centrality", "node"))["node"]
    group_stats = members.groupBy("group").agg(
        _blocks_needed().alias("blocks"), hub.alias("hub")
    )
    large_groups = scratch.save(group_stats.filter(col("blocks") > 1), f"{name}-large")

    block_ids = when(col("node") == col("hub"), _all_block_ids("blocks")).otherwise(
        array(_assign_block("blocks"))
    )
    partitioned = members.join(large_groups, "group", "left").withColumn(
        "block", explode(block_ids)
    )
    schema = "node long, parent long, group long, load double, stray boolean"
    block_links = map_groups(
        partitioned,
        ["group", "block"],
        lambda block: _link_block(block, matcher),
        schema,
    )
    block_links = scratch.save(block_links, f"{name}-within")

    links = block_links.select("node", "parent")
    unmatched = block_links.filter("stray")
    overflow_nodes = members.select("node").limit(0)
    if not unmatched.isEmpty():
        unresolved_groups = (
            unmatched.groupBy("group")
            .agg(_blocks_needed().alias("stray_blocks"))
            .join(large_groups, "group")
        )
        group_members = members.join(
            scratch.save(unresolved_groups, f"{name}-unsettled"), "group"
        )
        exceeds_limit = col("stray_blocks") > max_unmatched_blocks
        tiles = _build_unmatched_tiles(group_members.filter(~exceeds_limit), unmatched)
        overflow_nodes = group_members.filter(exceeds_limit).select("node")
        tile_keys = ["group", "stray_block", "block"]
        links = links.union(
            map_groups(
                tiles,
                tile_keys,
                lambda tile: _link_tile(tile, matcher),
                "node long, parent long",
            )
        )
    return LinkResult(links.filter(col("node") != col("parent")), overflow_nodes)


def find_connected_components(
    links: DataFrame, scratch: Scratch, name: str
) -> DataFrame:
    """Return each non-root ``node`` with the smallest node in its component as ``parent``.

    Every link must point to a smaller ``parent``. Each iteration hooks a node's parents onto the
    smallest of them and then shortcuts every link to its grandparent (pointer jumping), so a chain
    converges in logarithmically many iterations (cf. Liu and Tarjan, 2019). A node's neighbors are
    never collected into a single task.
    """
    links = scratch.save(links.distinct(), f"{name}-0")
    for iteration in count(1):
        min_parents = scratch.save(
            links.groupBy("node").agg(F.min("parent").alias("least")), f"{name}-least"
        )
        is_extra_parent = col("parent") != col("least")
        hooked = links.join(min_parents, "node").select(
            when(is_extra_parent, col("parent")).otherwise(col("node")).alias("node"),
            col("least").alias("parent"),
            is_extra_parent.alias("hooked"),
        )
        with_grandparents = hooked.join(
            min_parents.toDF("parent", "above"), "parent", "left"
        )
        has_changed = bool_or(col("hooked") | col("above").isNotNull()).alias("moved")
        links = with_grandparents.groupBy(
            "node", coalesce("above", "parent").alias("parent")
        ).agg(has_changed)
        links = scratch.save(links, f"{name}-{iteration % 2}")
        if not links.filter("moved").count():
            return links.select("node", "parent")


def _blocks_needed() -> Column:
    # Decimal sums are order-independent, so a retried task produces the same block assignment.
    return ceil(F.sum(col("load").cast("decimal(8,7)"))).cast("long")


def _assign_block(block_count_column: str) -> Column:
    return pmod(xxhash64("node"), col(block_count_column))


def _all_block_ids(block_count_column: str) -> Column:
    return sequence(lit(0), col(block_count_column) - 1)


def _build_unmatched_tiles(members: DataFrame, unmatched: DataFrame) -> DataFrame:
    """Pair each block of a group's unmatched members, flagged ``probe``, with each block of the full group."""
    probes = members.join(unmatched, ["group", "node"], "left_semi").select(
        "*",
        _assign_block("stray_blocks").alias("stray_block"),
        explode(_all_block_ids("blocks")).alias("block"),
    )
    targets = members.select(
        "*",
        explode(_all_block_ids("stray_blocks")).alias("stray_block"),
        _assign_block("blocks").alias("block"),
    )
    return probes.withColumn("probe", lit(True)).unionByName(
        targets.withColumn("probe", lit(False))
    )


def _link_block(block: pa.Table, matcher: Matcher) -> Columns:
    nodes = block["node"].to_numpy()
    hub = block["hub"][0].as_py()
    order = np.argsort(-block["centrality"].to_numpy(), kind="stable")
    parents = _connect_matching_nodes(
        nodes,
        matcher(block),
        [(row, order[pos + 1 :]) for pos, row in enumerate(order[:-1])],
    )
    is_unmatched = (
        np.zeros(len(nodes), bool)
        if hub is None
        else parents != parents[nodes == hub][0]
    )
    output_mask = is_unmatched | (parents != nodes)
    passthrough_columns = {
        name: block[name].to_numpy()[output_mask] for name in ("node", "group", "load")
    }
    return {
        **passthrough_columns,
        "parent": parents[output_mask],
        "stray": is_unmatched[output_mask],
    }


def _link_tile(tile: pa.Table, matcher: Matcher) -> Columns:
    nodes = tile["node"].to_numpy()
    is_probe = tile["probe"].to_numpy()
    targets = np.flatnonzero(~is_probe)
    parents = _connect_matching_nodes(
        nodes, matcher(tile), [(row, targets) for row in np.flatnonzero(is_probe)]
    )
    is_linked = parents != nodes
    return {"node": nodes[is_linked], "parent": parents[is_linked]}


def _connect_matching_nodes(
    nodes: np.ndarray,
    find_matches: Callable[[int, np.ndarray], np.ndarray],
    comparisons: list[tuple[int, np.ndarray]],
) -> np.ndarray:
    """Return the smallest node connected to each row, skipping comparisons between already connected rows."""
    parents = nodes.copy()
    for row, candidates in comparisons:
        unconnected = candidates[parents[candidates] != parents[row]]
        if len(unconnected) and len(matched := find_matches(row, unconnected)):
            roots_to_merge = np.append(parents[matched], parents[row])
            parents[np.isin(parents, roots_to_merge)] = roots_to_merge.min()
    return parents
