"""Centrality and community detection on the payment graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, struct, when

from ledgerloom.functions.arithmetic import share, total
from ledgerloom.operators.graphs.merging import detect_communities
from ledgerloom.operators.graphs.numbering import assign_node_ids, to_compact_bytes
from ledgerloom.operators.graphs.page_rank import page_rank
from ledgerloom.operators.graphs.sizing import scale_partitions
from ledgerloom.operators.keyed import skew_join, union_by_name
from ledgerloom.operators.spends import filter_addressed_outputs, resolve_inputs
from ledgerloom.plans.graph.ownership import label_address_groups
from ledgerloom.scratch import stage


def compute_centrality(
    inputs: DataFrame, outputs: DataFrame, iterations: int = 20
) -> DataFrame:
    """Compute each address's PageRank `score`, in-degree (`payers`) and out-degree (`payees`), ignoring self-loops."""
    with scale_partitions(outputs.sparkSession, inputs.count() + outputs.count()):
        nodes = assign_node_ids(filter_addressed_outputs(outputs), "addr")
        senders, receivers = _get_senders_and_receivers(inputs, outputs, nodes)
        participants = senders.withColumn("pays", lit(True)).union(
            receivers.withColumn("pays", lit(False))
        )
        participants = stage(participants.withColumnRenamed("txid", "group").distinct())
    scores = page_rank(
        nodes, participants.filter("pays"), participants.filter("not pays"), iterations
    )
    return scores.selectExpr(
        "addr", "score", "incoming as payers", "outgoing as payees"
    )


def detect_payment_communities(inputs: DataFrame, outputs: DataFrame) -> DataFrame:
    """Assign each output address to a community, identified by the community's minimum address.

    Each transaction adds an edge from its largest sender by input value to every other participant.
    `links` is an address's weighted degree, and `inside_share` is the fraction of it within its community.
    """
    with scale_partitions(outputs.sparkSession, inputs.count() + outputs.count()):
        # Node IDs must preserve address order because tie-breaking and community IDs depend on it.
        nodes = assign_node_ids(
            filter_addressed_outputs(outputs), "addr", in_order=True
        )
        senders, receivers = _get_senders_and_receivers(inputs, outputs, nodes, "val")
        participants = union_by_name([senders, receivers]).groupBy("txid", "node")
        participants = stage(
            participants.agg(when(count("val") > 0, total("val")).alias("put_in"))
        )
        top_sender = F.max(struct("put_in", "node"))["node"]
        top_senders = (
            participants.filter("put_in is not null")
            .groupBy("txid")
            .agg(top_sender.alias("src"))
        )
        edges = (
            skew_join(participants, top_senders, ["txid"])
            .filter("src != node")
            .groupBy("src", col("node").alias("dst"))
        )
        edges = stage(edges.agg(count("*").alias("weight")), replacing=participants)

        members = label_address_groups(
            nodes.selectExpr("node as addr"), detect_communities(edges)
        )
        members = stage(members.toDF("node", "community", "community_size"))
        degree_stats = stage(
            edges.join(members.selectExpr("node as dst", "community as other"), "dst")
            .join(members.selectExpr("node as src", "community as own"), "src")
            .selectExpr(
                "explode(array(src, dst)) as node",
                "weight",
                "if(own = other, weight, 0) as inside",
            )
            .groupBy("node")
            .agg(
                F.sum("weight").alias("links"),
                share(F.sum("inside"), F.sum("weight")).alias("inside_share"),
            )
        )
    community_ids = nodes.selectExpr("node as community", "addr as community_id")
    enriched = (
        members.join(community_ids, "community")
        .join(nodes, "node")
        .join(degree_stats, "node", "left")
    )
    return enriched.select(
        "addr", "community_id", "community_size", "links", "inside_share"
    ).fillna({"links": 0})


def _get_senders_and_receivers(
    inputs: DataFrame, outputs: DataFrame, nodes: DataFrame, *spent_columns: str
) -> tuple[DataFrame, DataFrame]:
    """Return senders (one row per resolved input) and receivers (one row per addressed output).

    Both have a binary-encoded `txid` and a `node`. Senders also include `spent_columns` from the spent output.
    """
    addressed_outputs = filter_addressed_outputs(outputs).select(
        to_compact_bytes("txid"), "vout_n", "addr", *spent_columns
    )
    node_outputs = stage(addressed_outputs.join(nodes, "addr").drop("addr"))
    senders = resolve_inputs(
        inputs.select(to_compact_bytes("txid"), to_compact_bytes("vin_txid"), "vin_n"),
        node_outputs,
    )
    return senders.select("txid", "node", *spent_columns), node_outputs.select(
        "txid", "node"
    )
