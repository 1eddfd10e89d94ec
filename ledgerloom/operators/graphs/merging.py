"""Cluster nodes by graph contraction. Each iteration shrinks the graph, so the first ones do most of the work."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from ledgerloom.operators.keyed import skew_join, with_group_totals
from ledgerloom.scratch import stage


def connected_components(memberships: DataFrame) -> DataFrame:
    """Assign a connected component `label` to each `node` that shares a `group` with another node.

    Members are linked to their group's minimum node rather than pairwise. In each iteration, a node
    takes as its label either its best neighbour or that neighbour's best, ranked by a hashed priority. A star
    collapses in one iteration and a path shrinks by a constant factor, so the iteration count is logarithmic.
    """
    hubs = with_group_totals(
        stage(memberships.select("group", "node")), ["group"], hub=F.min("node")
    )
    edges = stage(
        hubs.filter("hub != node").selectExpr("hub as src", "node as dst").distinct()
    )
    label_maps: list[DataFrame] = []
    while not label_maps or not edges.isEmpty():
        candidate = struct(
            xxhash64("dst", lit(len(label_maps))).alias("priority"),
            col("dst").alias("node"),
        )
        first_hop = (
            symmetrize_edges(edges).groupBy("src").agg(F.min(candidate).alias("best"))
        )
        second_hop = first_hop.selectExpr("src as neighbour", "best as onward")
        hops = skew_join(
            first_hop.withColumn("neighbour", col("best.node")),
            second_hop,
            ["neighbour"],
            "left",
        )
        label_maps.append(
            stage(hops.selectExpr("src as node", "least(best, onward).node as label"))
        )
        contracted = _relabel(edges, label_maps[-1]).filter("src != dst")
        contracted = contracted.selectExpr(
            "least(src, dst) as src", "greatest(src, dst) as dst"
        ).distinct()
        edges = stage(contracted, replacing=edges)
    return _compose_labels(label_maps)


def detect_communities(edges: DataFrame, min_gain: float = 0.01) -> DataFrame:
    """Assign a community `label` to each `node` by greedy modularity optimisation.

    Edges have a `weight` and are treated as undirected. In each iteration, a community picks the
    neighbour with the highest modularity gain and merges into it if that neighbour is larger.
    Modularity discounts edges expected from size alone, so a hub doesn't absorb all of its
    neighbours. Iteration stops once modularity improves by no more than `min_gain`.
    """
    community_edges = stage(_sum_edge_weights(edges))
    volumes, total_weight, modularity = _compute_community_stats(
        symmetrize_edges(community_edges)
    )
    label_maps = [volumes.selectExpr("node", "node as label")]
    while total_weight:
        edges_with_volumes = (
            community_edges.filter("src != dst")
            .join(volumes.selectExpr("node as src", "volume as src_volume"), "src")
            .join(volumes.selectExpr("node as dst", "volume as dst_volume"), "dst")
            .selectExpr(
                "weight",
                "stack(2, src, dst, src_volume, dst_volume, dst, src, dst_volume, src_volume)",
            )
            .toDF("weight", "src", "dst", "src_volume", "dst_volume")
        )
        gain = col("weight") - col("src_volume") / total_weight * col("dst_volume")
        is_larger = expr(
            "dst_volume > src_volume or (dst_volume = src_volume and dst > src)"
        )
        candidate = struct(gain.alias("gain"), is_larger.alias("is_larger"), "dst")
        best_candidates = edges_with_volumes.groupBy("src").agg(
            F.max(candidate).alias("choice")
        )
        label = expr("if(choice.gain > 0 and choice.is_larger, choice.dst, src)")
        labels = stage(
            best_candidates.select(col("src").alias("node"), label.alias("label"))
        )

        community_edges = stage(
            _sum_edge_weights(_relabel(community_edges, labels)),
            replacing=community_edges,
        )
        prev_modularity = modularity
        volumes, _, modularity = _compute_community_stats(
            symmetrize_edges(community_edges)
        )
        if modularity > prev_modularity:
            label_maps.append(labels)
        if modularity - prev_modularity <= min_gain:
            break
    return _compose_labels(label_maps)


def symmetrize_edges(edges: DataFrame) -> DataFrame:
    """Return each edge in both directions."""
    attribute_cols = [
        column for column in edges.columns if column not in ("src", "dst")
    ]
    return edges.selectExpr(
        "stack(2, src, dst, dst, src) as (src, dst)", *attribute_cols
    )


def _sum_edge_weights(edges: DataFrame) -> DataFrame:
    """Return one undirected edge per node pair, summing the weights of both directions."""
    endpoints = least("src", "dst").alias("src"), greatest("src", "dst").alias("dst")
    return edges.groupBy(*endpoints).agg(F.sum("weight").alias("weight"))


def _compute_community_stats(directed_edges: DataFrame) -> tuple[DataFrame, int, float]:
    """Return each community's volume, the total directed edge weight, and the modularity."""
    volumes = directed_edges.groupBy(col("src").alias("node")).agg(
        F.sum("weight").alias("volume"),
        expr("sum(if(src = dst, weight, 0))").alias("inside"),
    )
    volumes = stage(volumes)
    sums = volumes.selectExpr(
        "sum(volume)", "sum(inside)", "sum(cast(volume as decimal(19,0)) * volume)"
    )
    total_weight, internal_weight, sum_squares = (
        int(value or 0) for value in sums.first()
    )
    return (
        volumes,
        total_weight,
        (
            (internal_weight * total_weight - sum_squares) / total_weight**2
            if total_weight
            else 0.0
        ),
    )


def _relabel(edges: DataFrame, labels: DataFrame) -> DataFrame:
    """Replace each edge endpoint with its label, leaving unlabelled endpoints unchanged."""
    for endpoint in ("src", "dst"):
        labelled = edges.join(
            labels.withColumnRenamed("node", endpoint), endpoint, "left"
        )
        edges = labelled.withColumn(endpoint, coalesce("label", endpoint)).drop("label")
    return edges


def _compose_labels(label_maps: Sequence[DataFrame]) -> DataFrame:
    """Map the original nodes to their final labels. Composing in reverse order keeps all but one join small."""
    labels = label_maps[-1]
    for label_map in reversed(label_maps[:-1]):
        joined = label_map.join(
            labels.selectExpr("node as label", "label as final"), "label", "left"
        )
        labels = joined.selectExpr("node", "coalesce(final, label) as label")
    return labels
