"""Dependency depth of stale blocks within a branch and of transactions within a block."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from ledgerloom.operators.chain import stale_blocks
from ledgerloom.operators.graphs.paths import find_roots, longest_paths
from ledgerloom.operators.keyed import skew_join, present_in
from ledgerloom.scratch import stage


def find_stale_branches(raw_blocks: DataFrame, block_index: DataFrame) -> DataFrame:
    """Return each stale block with its branch root, branch length, depth and main-chain fork point."""
    headers = raw_blocks.selectExpr("hash", "height", "previousblockhash as parent")
    stale = stage(stale_blocks(headers, block_index).distinct())
    edges = stale.join(
        stale.selectExpr("hash as parent", "height as parent_height"), "parent"
    )
    roots = find_roots(
        edges.filter("parent_height < height").withColumnRenamed("hash", "node")
    )
    block_depths = stale.join(
        roots.withColumnRenamed("node", "hash"), "hash", "left"
    ).selectExpr(
        "hash",
        "height",
        "coalesce(root, hash) as branch_root",
        "coalesce(distance, 0) + 1 as depth",
    )
    forks = present_in(stale, block_index.selectExpr("hash as parent"), ["parent"])
    branches = block_depths.groupBy("branch_root").agg(
        F.max("depth").alias("branch_length")
    )
    branches = branches.join(
        forks.selectExpr("hash as branch_root", "parent as fork_hash"),
        "branch_root",
        "left",
    )
    return skew_join(block_depths, branches, ["branch_root"]).select(
        *block_depths.columns, "fork_hash", "branch_length"
    )


def compute_spend_depths(transactions: DataFrame, inputs: DataFrame) -> DataFrame:
    """Compute each transaction's number of `parents` and dependency `depth` within its block.

    `depth` is null for transactions in or downstream of a cycle.
    """
    tx_blocks = transactions.select("txid", "blockhash")
    in_block_spends = inputs.join(tx_blocks, "txid").join(
        tx_blocks.withColumnRenamed("txid", "vin_txid"), ["vin_txid", "blockhash"]
    )
    edges = stage(
        in_block_spends.selectExpr("vin_txid as src", "txid as dst").distinct()
    )
    parent_counts = edges.groupBy(col("dst").alias("txid")).agg(
        count("*").alias("parents")
    )
    child_depths = parent_counts.join(
        longest_paths(edges).withColumnRenamed("node", "txid"), "txid"
    )
    return tx_blocks.join(child_depths, "txid", "left").selectExpr(
        "txid",
        "blockhash",
        "coalesce(parents, 0) as parents",
        "if(parents is null, 0, depth) as depth",
    )
