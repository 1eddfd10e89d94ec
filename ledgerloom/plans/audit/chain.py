"""Detect missing or inconsistent data in an export or the stored chain."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from ledgerloom.operators.chain import get_main_chain_blocks
from ledgerloom.operators.flatten import explode_block_txids
from ledgerloom.operators.keyed import skew_join, union_by_name
from ledgerloom.operators.ordered import (
    preceding_max,
    running_sum,
    with_running_aggregates,
)
from ledgerloom.scratch import stage


def find_export_problems(
    block_index: DataFrame, raw_blocks: DataFrame, raw_transactions: DataFrame
) -> DataFrame:
    """Return one row per distinct `problem`, with the affected `hash` and `txid` where applicable."""
    blocks = stage(get_main_chain_blocks(raw_blocks.drop("difficulty"), block_index))
    indexed_blocks = block_index.selectExpr("hash", "height as indexed_height").join(
        blocks, "hash", "left"
    )
    blocks_with_parent = blocks.join(
        block_index.selectExpr("height + 1 as height", "hash as parent"), "height"
    )
    block_txids = explode_block_txids(blocks)
    transactions = raw_transactions.selectExpr(
        "txid", "blockhash", "true as found"
    ).dropDuplicates(["txid"])
    block_txs = skew_join(block_txids, transactions, ["txid"], "left")

    blocks_by_problem = {
        "no_block": indexed_blocks.filter("height is null"),
        "height_mismatch": indexed_blocks.filter("height != indexed_height"),
        "count_mismatch": blocks.filter("ntx is null or tx is null or ntx != size(tx)"),
        "parent_mismatch": blocks_with_parent.filter(
            "not (previousblockhash <=> parent)"
        ),
    }
    block_problems = union_by_name(
        df.select(lit(name).alias("problem"), "hash")
        for name, df in blocks_by_problem.items()
    )
    tx_problems = block_txs.filter("not (blockhash <=> hash)").selectExpr(
        "if(found is null, 'no_transaction', 'wrong_block') as problem", "hash", "txid"
    )
    unlisted_txs = transactions.join(
        block_txids.select("txid").distinct(), "txid", "left_anti"
    )
    return union_by_name(
        [
            tx_problems,
            block_problems.distinct(),
            unlisted_txs.selectExpr("'unlisted' as problem", "txid"),
        ]
    )


def find_height_anomalies(blocks: DataFrame) -> DataFrame:
    """Return maximal contiguous height ranges with no block ('missing') or multiple blocks per height ('contested')."""
    heights = with_running_aggregates(
        blocks.groupBy("height").agg(count("*").alias("blocks")),
        [],
        ["height"],
        previous=preceding_max("height"),
        contested_so_far=running_sum((col("blocks") > 1).cast("int")),
    )
    anomalies = stage(heights.filter("blocks > 1 or height > previous + 1"))
    missing = anomalies.filter("height > previous + 1").selectExpr(
        "previous + 1 as first_height",
        "height - 1 as last_height",
        "'missing' as kind",
        "bigint(0) as blocks",
    )
    runs = anomalies.filter("blocks > 1").groupBy(
        (col("height") - col("contested_so_far")).alias("run")
    )
    contested = runs.agg(
        F.min("height").alias("first_height"),
        F.max("height").alias("last_height"),
        lit("contested").alias("kind"),
        F.sum("blocks").alias("blocks"),
    )
    return union_by_name([missing, contested]).selectExpr(
        "first_height",
        "last_height",
        "kind",
        "last_height - first_height + 1 as heights",
        "blocks",
    )
