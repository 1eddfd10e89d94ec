"""Trace funds forward from an address category (theft by default) and along peel chains."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, least, lit, max_by, struct, when

from ledgerloom.functions.arithmetic import share, total
from ledgerloom.operators.graphs.numbering import assign_node_ids
from ledgerloom.operators.graphs.paths import find_roots, shortest_paths
from ledgerloom.operators.keyed import skew_join, with_group_totals
from ledgerloom.operators.owners import THEFT, get_address_owners
from ledgerloom.operators.spends import SPENT_OUTPUT_KEY, resolve_inputs
from ledgerloom.scratch import stage

# Truncate lineage at this hop interval to bound the plan size, regardless of the number of hops requested.
_SPENDS_PER_JOB = 10


def reach(
    inputs: DataFrame,
    outputs: DataFrame,
    known_addresses: DataFrame,
    category: str = THEFT,
) -> DataFrame:
    """Return each transaction reachable from addresses in `category`, with its shortest distance in `hops`.

    `source_addr` is the nearest source address, with ties broken by minimum address.
    """
    source_outputs = stage(
        outputs.join(get_address_owners(known_addresses, category), "addr", "left_semi")
    )
    first_hop = (
        resolve_inputs(inputs, source_outputs)
        .groupBy("txid")
        .agg(F.min("addr").alias("origin"))
    )
    # Only transactions with inputs are reachable, so the inner joins can safely drop edges from all others.
    nodes = assign_node_ids(inputs, "txid")
    edges = inputs.join(nodes.toDF("txid", "dst"), "txid").join(
        nodes.toDF("vin_txid", "src"), "vin_txid"
    )
    reachable = shortest_paths(edges, first_hop.join(nodes, "txid"))
    return reachable.join(nodes, "node").selectExpr(
        "txid", "hops + 1 as hops", "origin as source_addr"
    )


def taint(
    inputs: DataFrame,
    outputs: DataFrame,
    known_addresses: DataFrame,
    category: str = THEFT,
    spends: int = 10,
) -> DataFrame:
    """Return outputs tainted by addresses in `category` within `spends` hops, with the tainted fraction as `taint`.

    An output to a source address always has taint 1. A transaction's other outputs all inherit the
    value-weighted mean taint of its inputs, so the iterations run on transactions, not outputs.
    """
    if spends < 1:
        raise ValueError(f"spends must be at least 1, got {spends}")
    source_addresses = get_address_owners(known_addresses, category).selectExpr(
        "addr", "true as is_source"
    )
    flagged_outputs = outputs.join(source_addresses, "addr", "left")
    # Source outputs don't depend on their transaction's taint, so their parent is left null.
    parent = when(col("is_source").isNull(), col("vin_txid")).alias("parent")
    funding = stage(
        resolve_inputs(inputs, flagged_outputs.filter("val > 0"))
        .groupBy("txid", parent)
        .agg(total("val").alias("val"))
    )
    funding = with_group_totals(funding, ["txid"], funded=total("val"))
    funding = stage(
        funding.select("txid", "parent", share("val", "funded").alias("part"))
    )

    direct_taint = funding.filter("parent is null").selectExpr("txid", "part as taint")
    tx_taint = direct_taint
    for hop in range(2, spends + 1):
        inherited_taint = skew_join(
            funding, tx_taint.withColumnRenamed("txid", "parent"), ["parent"]
        )
        contributions = inherited_taint.selectExpr(
            "txid", "part * taint as taint"
        ).unionByName(direct_taint)
        tx_taint = contributions.groupBy("txid").agg(
            least(F.sum("taint"), lit(1.0)).alias("taint")
        )
        if hop % _SPENDS_PER_JOB == 0:
            tx_taint = stage(tx_taint)

    output_taint = skew_join(flagged_outputs, tx_taint, ["txid"], "left")
    return output_taint.selectExpr(
        "txid", "vout_n", "addr", "val", "if(is_source, 1d, taint) as taint"
    ).filter("taint > 0")


def find_peel_chains(
    inputs: DataFrame, outputs: DataFrame, min_length: int = 3
) -> DataFrame:
    """Find peel chains, an incremental payout pattern typical of hot wallets and laundering.

    A peel has one input and two unequal outputs. It extends a chain if it is the only spender of another
    peel's larger output. `peeled` sums the smaller outputs, and `remainder` is the final larger output.
    """
    input_stats = inputs.groupBy("txid").agg(
        count("*").alias("inputs"), F.min(struct(*SPENT_OUTPUT_KEY)).alias("input")
    )
    output_stats = outputs.groupBy("txid").agg(
        count("*").alias("outputs"),
        F.min("val").alias("smaller"),
        F.max("val").alias("larger"),
        max_by("vout_n", "val").alias("larger_n"),
    )
    peels = input_stats.filter("inputs = 1").join(
        output_stats.filter("outputs = 2 and smaller < larger"), "txid"
    )
    peels = stage(peels.select("txid", "input.*", "smaller", "larger", "larger_n"))

    double_spends = inputs.groupBy(*SPENT_OUTPUT_KEY).count().filter("count > 1")
    remainders = (
        peels.select("txid", "larger_n")
        .toDF(*SPENT_OUTPUT_KEY)
        .join(double_spends, SPENT_OUTPUT_KEY, "left_anti")
    )
    edges = skew_join(peels, remainders, SPENT_OUTPUT_KEY, "left_semi").selectExpr(
        "txid as node", "vin_txid as parent"
    )
    peels_with_roots = peels.join(
        find_roots(edges).withColumnRenamed("node", "txid"), "txid", "left"
    ).fillna({"distance": 0})
    chains = peels_with_roots.groupBy(coalesce("root", "txid").alias("first_txid")).agg(
        max_by("txid", "distance").alias("last_txid"),
        count("*").alias("peels"),
        total("smaller").alias("peeled"),
        max_by("larger", "distance").alias("remainder"),
    )
    return chains.filter(col("peels") >= min_length)
