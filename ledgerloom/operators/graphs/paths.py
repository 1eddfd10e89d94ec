"""Shortest and longest paths in graphs of arbitrary depth.

Spend graphs contain many long chains because each payment's change funds the next. To avoid traversing
them hop by hop, these algorithms use pointer doubling or node contraction.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count, expr, lit, pmod

from ledgerloom.operators.keyed import skew_join, deduplicate_by_key, union_by_name
from ledgerloom.scratch import AppendOnlyStagingTable, stage

# Search data is sorted by node hash bucket so each iteration reads only the buckets in its frontier.
_NUM_BUCKETS = 4096


def find_roots(parent_links: DataFrame) -> DataFrame:
    """Return each single-parent `node` with its `root` (first ancestor with no `parent`) and the `distance` to it.

    Uses pointer doubling. Nodes on or downstream of a cycle have no root and are excluded.
    """
    state = stage(
        parent_links.selectExpr(
            "node", "parent as root", "bigint(1) as distance", "true as open"
        )
    )
    open_count = None
    while True:
        ancestors = state.selectExpr(
            "node as root",
            "root as next_root",
            "distance as further",
            "open as next_open",
        )
        advanced = state.filter("open").join(ancestors, "root", "left")
        advanced = advanced.selectExpr(
            "node",
            "coalesce(next_root, root) as root",
            "distance + coalesce(further, 0) as distance",
            "coalesce(next_open, false) as open",
        )
        state = stage(advanced.unionByName(state.filter("not open")), replacing=state)
        previous_open_count = open_count
        open_count = state.filter("open").count()
        if open_count in (0, previous_open_count):
            return state.filter("not open").drop("open")


def shortest_paths(edges: DataFrame, seeds: DataFrame) -> DataFrame:
    """Return each `node` reachable from the seeds with its minimum `hops`, breaking ties by smallest `origin`.

    `seeds` must contain distinct nodes, each with an origin; they start at 0 hops. Edges are partitioned
    once. Each iteration joins only the frontier to them and appends paths that improve on the best known.
    """
    seeds = stage(seeds)
    chains, shortcuts = _contract_chains(
        edges.join(seeds.selectExpr("node as dst"), "dst", "left_anti")
    )
    shortcuts = stage(shortcuts).withColumn("bucket", _bucket("src"))
    shortcuts = stage(
        shortcuts.repartitionByRange("bucket", "dst").sortWithinPartitions("bucket")
    )

    visited = AppendOnlyStagingTable(edges.sparkSession)
    candidates = seeds.select(
        "node", lit(0).cast("bigint").alias("hops"), "origin", _bucket("node")
    )
    while buckets := candidates.agg(collect_set("bucket")).first()[0]:
        bucket_filter = f"bucket in ({', '.join(map(str, buckets))})"
        known = (
            visited.read(candidates.schema)
            .filter(bucket_filter)
            .join(candidates.select("node"), "node", "left_semi")
        )
        known = known.selectExpr("node as known_node", "struct(hops, origin) as known")
        improved = candidates.join(
            known,
            expr("node = known_node and known <= struct(hops, origin)"),
            "left_anti",
        )
        frontier = visited.add(improved.sortWithinPartitions("bucket")).selectExpr(
            "node as src", "hops", "origin"
        )
        expanded = (
            shortcuts.filter(bucket_filter)
            .join(frontier, "src")
            .selectExpr("dst as node", "hops + length as hops", "origin")
        )
        candidates = stage(
            deduplicate_by_key(expanded, ["node"]).select("*", _bucket("node")),
            replacing=candidates,
        )

    reached = stage(
        deduplicate_by_key(visited.read(candidates.schema).drop("bucket"), ["node"])
    )
    chain_paths = chains.join(reached.withColumnRenamed("node", "root"), "root")
    return reached.unionByName(
        chain_paths.selectExpr("node", "hops + distance as hops", "origin")
    )


def longest_paths(edges: DataFrame) -> DataFrame:
    """Return the `depth` (longest path from a source) of each `node` with an incoming edge.

    Depth is null on or downstream of a cycle. Each round contracts an independent set of nodes by
    linking their parents directly to their children. Chains, ladders and other narrow subgraphs lose a
    constant fraction of their nodes per round, regardless of depth. Depths are then resolved by
    processing the rounds in reverse.
    """
    # An arc with a null `src` holds a candidate depth as its length. An infinite length marks a cycle.
    sources = (
        edges.selectExpr("src as dst")
        .distinct()
        .join(edges.select("dst").distinct(), "dst", "left_anti")
    )
    arcs = stage(
        union_by_name(
            [
                edges.selectExpr("src", "dst", "1D as length"),
                sources.selectExpr("dst", "0D as length"),
            ]
        )
    )
    rounds: list[DataFrame] = []
    while not (
        incoming := stage(
            skew_join(
                arcs, _select_bypass_nodes(arcs, len(rounds)), ["dst"], "left_semi"
            )
        )
    ).isEmpty():
        rounds.append(incoming)
        remaining = skew_join(
            arcs, incoming.select("dst").distinct(), ["dst"], "left_anti"
        )
        with_parents = remaining.join(
            incoming.selectExpr("dst as src", "src as parent", "length as before"),
            "src",
            "left",
        )
        contracted = with_parents.selectExpr(
            "nvl2(before, parent, src) as src",
            "dst",
            "length + nvl(before, 0) as length",
        )
        contracted = contracted.selectExpr(
            "nullif(src, dst) as src",
            "dst",
            "if(src = dst, double('inf'), length) as length",
        )
        arcs = stage(
            contracted.groupBy("src", "dst").agg(F.max("length").alias("length")),
            replacing=arcs,
        )

    # A source can always be contracted, so any remaining node is on or downstream of a cycle.
    depths = AppendOnlyStagingTable(edges.sparkSession)
    schema = depths.add(
        arcs.selectExpr("dst as src", "double('inf') as depth").distinct()
    ).schema
    for incoming in reversed(rounds):
        candidates = incoming.join(depths.read(schema), "src", "left").groupBy(
            col("dst").alias("src")
        )
        depths.add(candidates.agg(expr("max(length + nvl(depth, 0)) as depth")))
    return (
        depths.read(schema)
        .filter("depth > 0")
        .selectExpr("src as node", "try_cast(depth as bigint) as depth")
    )


def _bucket(node_col: str) -> Column:
    return pmod(F.hash(node_col), lit(_NUM_BUCKETS)).alias("bucket")


def _contract_chains(edges: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return single-parent nodes mapped to their roots, and edges between the other nodes weighted by `length`."""
    edges = stage(edges.select("src", "dst").distinct())
    parents = edges.groupBy(col("dst").alias("node")).agg(
        F.min("src").alias("parent"), count("*").alias("count")
    )
    chains = find_roots(parents.filter("count = 1"))
    junction_edges = edges.join(chains.selectExpr("node as dst"), "dst", "left_anti")
    shortcuts = junction_edges.join(
        chains.withColumnRenamed("node", "src"), "src", "left"
    )
    return chains, shortcuts.selectExpr(
        "coalesce(root, src) as src", "dst", "coalesce(distance, 0) + 1 as length"
    )


def _select_bypass_nodes(arcs: DataFrame, seed: int) -> DataFrame:
    """Select nodes (as `dst`) whose contraction at most doubles their arcs and costs less than any eligible neighbour's."""
    endpoints = arcs.selectExpr(
        "stack(2, src, 0, 1, dst, int(src is not null), 0) as (node, parents, children)"
    )
    degrees = (
        endpoints.filter("node is not null")
        .groupBy("node")
        .sum("parents", "children")
        .toDF("node", "up", "down")
    )
    candidates = degrees.filter("double(up) * down <= 2 * (up + down)")
    candidates = candidates.selectExpr(
        "node", f"struct(up * down as arcs, xxhash64(node, {seed}) as draw) as cost"
    )
    conflicts = skew_join(
        skew_join(arcs, candidates.toDF("src", "src_cost"), ["src"]),
        candidates.toDF("dst", "dst_cost"),
        ["dst"],
    )
    excluded = conflicts.selectExpr(
        "if(src_cost > dst_cost, src, dst) as node"
    ).distinct()
    return candidates.join(excluded, "node", "left_anti").selectExpr("node as dst")
