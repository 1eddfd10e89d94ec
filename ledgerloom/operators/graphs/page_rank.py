"""PageRank on a graph defined by groups, where each sender links to every receiver in its group except itself.

Node IDs are non-negative integers, and a pair that appears in several groups counts as one edge. Enumerating
the pairs would be quadratic in group size. Instead, each sender reaches the receivers of its largest group
through that group's hub, a virtual node with a negative ID, and has direct edges only to its other receivers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    expr,
    get,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from ledgerloom.operators.graphs.numbering import assign_node_ids
from ledgerloom.operators.graphs.sizing import scale_partitions, task_count
from ledgerloom.operators.keyed import skew_join, present_in, union_by_name
from ledgerloom.scratch import stage

# Number of walk steps that run as one Spark job and reuse one shuffle of the edges.
_STEPS_PER_JOB = 5

# Target number of left rows per key and salt in a many-to-many join. Each salt gets all of the key's right rows.
_ROWS_PER_SALT = 64

# Sentinel ID that stores a walk's total over all nodes. It never collides with a node or hub ID.
_TOTAL_NODE_ID = -(2**63)


def page_rank(
    nodes: DataFrame,
    senders: DataFrame,
    receivers: DataFrame,
    iterations: int = 20,
    damping: float = 0.85,
) -> DataFrame:
    """Add `score`, `incoming` and `outgoing` to each `node`, given distinct (group, node) senders and receivers.

    Each iteration propagates the damped scores along the edges and redistributes the remaining mass
    uniformly, so that scores sum to 1. Every score is therefore a weighted sum of the walks w0 = 1,
    w1 = propagate(w0), w2 = propagate(w1) and so on, with weights derived from the walk totals.
    No global aggregate is needed between steps, so several run in one job. Walk values are stored only
    for nodes with outgoing edges; propagating their weighted sum once more covers the remaining nodes.
    """
    spark = nodes.sparkSession
    node_count = nodes.count()
    with scale_partitions(spark, senders.count() + receivers.count()):
        hubs, edges = route_through_hubs(senders, receivers)
    with scale_partitions(spark, node_count + edges.count()):
        fan_out = edges.groupBy("src").agg(F.sum("weight").alias("reach"))
        sources = hubs.selectExpr("node", "explode(array(node, hub)) as src")
        out_degrees = (
            skew_join(sources, fan_out, ["src"])
            .groupBy("node")
            .agg(F.sum("reach").alias("outgoing"))
        )
        out_degrees = out_degrees.filter("outgoing > 0").join(hubs, "node")
        out_degrees = stage(out_degrees.withColumn("share", damping / col("outgoing")))
        transitions = stage(_build_transitions(edges, out_degrees))

        hub_values = out_degrees.groupBy(col("hub").alias("node")).agg(
            F.sum("share").alias("value")
        )
        walks = _compute_walks(
            union_by_name([nodes.selectExpr("node", "1D as value"), hub_values]),
            transitions,
            iterations,
        )
        totals = dict(
            walks.filter(col("node") == _TOTAL_NODE_ID)
            .select("steps", "value")
            .collect()
        )
        weights: list[float] = []
        for _ in range(iterations + 1):
            propagated_mass = sum(
                weight * totals.get(steps, 0)
                for steps, weight in enumerate(weights, start=1)
            )
            weights.insert(0, (1 - propagated_mass) / max(node_count, 1))

        weighted_sum = F.sum(col("value") * get(lit(weights), col("steps") + 1)).alias(
            "value"
        )
        propagated = _propagate_values(
            walks.filter(col("steps") < iterations).groupBy("node").agg(weighted_sum),
            transitions,
        )
        in_degrees = _propagate_values(
            sources.groupBy("src").count().toDF("node", "value"), edges
        ).toDF("node", "incoming")
        metrics = union_by_name(
            [propagated, in_degrees, out_degrees.select("node", "outgoing")]
        ).filter("node >= 0")
        metrics = metrics.groupBy("node").agg(
            *[F.sum(name).alias(name) for name in ("value", "incoming", "outgoing")]
        )
        ranked = nodes.join(metrics, "node", "left").fillna(
            0, ["value", "incoming", "outgoing"]
        )
        return stage(
            ranked.withColumn("value", col("value") + weights[0]).withColumnRenamed(
                "value", "score"
            )
        )


def route_through_hubs(
    senders: DataFrame, receivers: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return each sender's `hub`, and sender and hub edges whose `weight` sums to 1 for linked pairs and 0 otherwise."""
    groups = assign_node_ids(receivers, "group").selectExpr("group", "~node as hub")
    members = stage(receivers.join(groups, "group").selectExpr("hub", "node as dst"))
    group_sizes = members.groupBy("hub").agg(count("*").alias("width"))
    sender_groups = stage(
        skew_join(senders.join(groups, "group"), group_sizes, ["hub"]).select(
            "node", "hub", "width"
        )
    )
    hubs = stage(
        sender_groups.groupBy("node").agg(
            F.max(struct("width", "hub"))["hub"].alias("hub")
        )
    )

    # Compute the extra receivers once per (hub, other group) pair and reuse them for all senders with that pair.
    other_groups = stage(
        sender_groups.selectExpr("node", "hub as other")
        .join(hubs, "node")
        .filter("other != hub")
    )
    candidates = _salted_join(
        other_groups.select("hub", "other").distinct(),
        members.toDF("other", "dst"),
        ["other"],
    )
    extra_receivers = stage(candidates.join(members, ["hub", "dst"], "left_anti"))
    direct_edges = (
        _salted_join(other_groups, extra_receivers, ["hub", "other"])
        .filter("node != dst")
        .select("node", "dst")
        .distinct()
    )
    # A sender that is also a receiver of its own hub gets a self-loop. Cancel it with an edge of weight -1.
    self_loops = hubs.join(
        members.withColumnRenamed("dst", "node"), ["hub", "node"], "left_semi"
    )
    edges = [
        present_in(members, hubs, ["hub"]).selectExpr(
            "hub as src", "dst", "1 as weight"
        ),
        direct_edges.selectExpr("node as src", "dst", "1 as weight"),
        self_loops.selectExpr("node as src", "node as dst", "-1 as weight"),
    ]
    return hubs, stage(union_by_name(edges))


def _build_transitions(edges: DataFrame, out_degrees: DataFrame) -> DataFrame:
    """Build the transition weights. A node's hub receives its `share` in the same step, so each step is a single join."""
    outbound = edges.join(
        out_degrees.selectExpr("node as src", "share"), "src", "left"
    ).filter("src < 0 or share > 0")
    outbound = outbound.selectExpr("src", "dst", "weight * nvl(share, 1) as weight")
    with_dst_hubs = outbound.join(
        out_degrees.selectExpr("node as dst", "hub", "share"), "dst", "left"
    )
    transitions = with_dst_hubs.selectExpr(
        "src", "stack(2, dst, weight, hub, weight * share) as (dst, weight)"
    )
    return (
        transitions.filter("dst is not null")
        .groupBy("src", "dst")
        .agg(F.sum("weight").alias("weight"))
    )


def _compute_walks(
    initial_values: DataFrame, transitions: DataFrame, iterations: int
) -> DataFrame:
    """Compute the propagated `value` after each number of `steps`, for transition sources and `_TOTAL_NODE_ID`."""
    to_total = transitions.groupBy("src").agg(
        expr("sum(if(dst >= 0, weight, 0))").alias("weight")
    )
    to_non_sinks = present_in(
        transitions, transitions.selectExpr("src as dst"), ["dst"]
    )
    walk_edges = stage(
        union_by_name([to_non_sinks, to_total.withColumn("dst", lit(_TOTAL_NODE_ID))])
    )
    batches = [stage(initial_values.withColumn("steps", lit(0)))]
    for completed_steps in range(0, iterations, _STEPS_PER_JOB):
        walk = batches[-1].filter(col("steps") == completed_steps)
        batch_walks = []
        for steps in range(
            completed_steps + 1, min(completed_steps + _STEPS_PER_JOB, iterations) + 1
        ):
            walk = _propagate_values(walk, walk_edges)
            batch_walks.append(walk.withColumn("steps", lit(steps)))
        batches.append(stage(union_by_name(batch_walks)))
    return union_by_name(batches)


def _propagate_values(values: DataFrame, edges: DataFrame) -> DataFrame:
    """Propagate each node's value along its weighted edges and sum the contributions per destination."""
    # `dst` is never null, and coalesce tells Spark so. Otherwise the next step pushes a null filter into this
    # one, whose plan then differs from the copy that is written out, so it runs twice.
    node = coalesce("dst", lit(0)).alias("node")
    contributions = skew_join(edges, values.withColumnRenamed("node", "src"), ["src"])
    return contributions.groupBy(node).agg(
        F.sum(col("value") * col("weight")).alias("value")
    )


def _salted_join(left: DataFrame, right: DataFrame, on: list[str]) -> DataFrame:
    """Run a many-to-many join with salted keys. Adaptive execution can't split it, as it sees only the small inputs."""
    key_counts = (
        left.groupBy(*on)
        .agg(count("*").alias("lefts"))
        .join(right.groupBy(*on).count(), on)
    )
    key_counts = stage(
        key_counts.selectExpr(
            *on, f"ceil(lefts / {_ROWS_PER_SALT}) as salts", "lefts * count as pairs"
        )
    )
    salt_counts = key_counts.drop("pairs")
    output_row_count = key_counts.agg(F.sum("pairs")).first()[0] or 0
    salted_left = left.join(salt_counts, on).withColumn(
        "salt", pmod(xxhash64(*left.columns), col("salts"))
    )
    salted_right = right.join(salt_counts, on).withColumn(
        "salt", explode(sequence(lit(0), col("salts") - 1))
    )
    # An explicit partition count stops adaptive execution from coalescing the salts back into one task.
    num_partitions = max(
        task_count(output_row_count), left.sparkSession.sparkContext.defaultParallelism
    )
    salted_left, salted_right = (
        df.drop("salts").repartition(num_partitions, *on, "salt")
        for df in (salted_left, salted_right)
    )
    return salted_left.join(salted_right.hint("merge"), [*on, "salt"]).drop("salt")
