"""Mining metrics that need raw node documents, since the ledger stores only one reward per block."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    get,
    lit,
    posexplode_outer,
    sort_array,
    struct,
    transform,
    when,
)

from ledgerloom.functions.arithmetic import share, total
from ledgerloom.functions.calendar import SECONDS_PER_DAY, utc_day
from ledgerloom.functions.documents import first_address, is_coinbase, miner
from ledgerloom.operators.chain import filter_confirmed, get_main_chain_blocks
from ledgerloom.operators.concentration import compute_concentration
from ledgerloom.operators.keyed import skew_join, present_in, with_group_totals
from ledgerloom.operators.owners import with_entity
from ledgerloom.scratch import stage

# Expected number of hashes needed to mine a block, per unit of difficulty.
HASHES_PER_DIFFICULTY = 2**32


def compute_full_payout_concentration(
    raw_transactions: DataFrame, block_index: DataFrame
) -> DataFrame:
    """Compute daily concentration over all coinbase outputs, and the amount recorded by the first-output rule."""
    coinbases = filter_confirmed(
        raw_transactions.filter(is_coinbase()).filter("time is not null"), block_index
    )
    coinbases = coinbases.select("txid", utc_day(), "vout").dropDuplicates(["txid"])
    outputs = coinbases.select(
        "day", posexplode_outer("vout").alias("position", "output")
    )
    # A coinbase without outputs yields one row with a null position. Count it as the first output.
    is_first = coalesce("position", lit(0)) == 0
    payouts = outputs.groupBy("day", first_address(col("output")).alias("addr")).agg(
        total("output.value").alias("paid"),
        count_if(is_first).alias("firsts"),
        total(when(is_first, col("output.value"))).alias("paid_first"),
    )
    payouts = stage(payouts)
    has_address = col("addr").isNotNull()
    daily_totals = payouts.groupBy("day").agg(
        F.sum("firsts").alias("coinbases"),
        F.sum(when(has_address, 0).otherwise(col("firsts"))).alias("unrecorded"),
        total("paid").alias("paid"),
        total(when(has_address, col("paid_first"))).alias("recorded"),
    )
    metrics = daily_totals.join(
        compute_concentration(payouts.filter(has_address), ["day"], "paid"),
        "day",
        "left",
    )
    return metrics.selectExpr(
        *daily_totals.columns,
        "coalesce(holders, 0) as recipients",
        "gini_index",
        "max_hash_rate",
    )


def estimate_hash_rates(
    block_index: DataFrame, raw_blocks: DataFrame, raw_transactions: DataFrame
) -> DataFrame:
    """Estimate each miner's daily hash rate from the difficulty of its main-chain blocks."""
    # Spark orders NaN above infinity, so the upper bound excludes both.
    valid_blocks = raw_blocks.filter(
        (col("difficulty") > 0) & (col("difficulty") < float("inf"))
    )
    blocks = get_main_chain_blocks(
        valid_blocks.select("hash", "time", "difficulty", get("tx", 0).alias("txid")),
        block_index,
    )
    coinbases = (
        raw_transactions.filter(is_coinbase()).select("txid", miner()).distinct()
    )
    blocks_with_miner = skew_join(blocks, coinbases, ["txid"], "left").fillna(
        {"miner": "unknown"}
    )
    miner_work = blocks_with_miner.groupBy(utc_day(), "miner").agg(
        count("*").alias("blocks"), F.sum("difficulty").alias("work")
    )
    return with_group_totals(stage(miner_work), ["day"], day_work=F.sum("work")).select(
        "day",
        "miner",
        "blocks",
        (col("work") * HASHES_PER_DIFFICULTY / SECONDS_PER_DAY).alias(
            "hashes_per_second"
        ),
        share("work", "day_work").alias("work_share"),
    )


def compute_stale_rates(
    block_index: DataFrame,
    raw_blocks: DataFrame,
    raw_transactions: DataFrame,
    known_addresses: DataFrame,
) -> DataFrame:
    """Compute the stale block rate per pool or address, over blocks at indexed heights.

    `lost_to` lists the entities that won those heights instead, most frequent first.
    """
    blocks = present_in(
        raw_blocks.select("hash", "height").distinct(), block_index, ["height"]
    )
    coinbases = (
        raw_transactions.filter(is_coinbase()).select("txid", miner()).distinct()
    )
    # The winning block's document can have an unindexed height, so resolve the entity for every document.
    documents = raw_blocks.select("hash", get("tx", 0).alias("txid")).distinct()
    entities = with_entity(
        skew_join(documents, coinbases, ["txid"], "left"), known_addresses
    )
    entities = stage(
        entities.select("hash", coalesce("entity", lit("unknown")).alias("entity"))
    )
    blocks_with_entity = stage(blocks.join(entities, "hash"))

    winners = block_index.join(entities, "hash", "left").selectExpr(
        "height", "nvl(entity, 'unknown') as winner"
    )
    losses = (
        blocks_with_entity.join(block_index, "hash", "left_anti")
        .join(winners, "height")
        .groupBy("entity", "winner")
        .count()
    )
    ranked_winners = sort_array(
        collect_list(struct((-col("count")).alias("order"), "winner"))
    )
    lost_to = transform(
        ranked_winners,
        lambda x: struct(x["winner"].alias("winner"), (-x["order"]).alias("losses")),
    )
    stale_counts = losses.groupBy("entity").agg(
        F.sum("count").alias("stale_blocks"), lost_to.alias("lost_to")
    )
    block_counts = (
        blocks_with_entity.groupBy("entity")
        .agg(count("*").alias("blocks"))
        .join(stale_counts, "entity", "left")
        .fillna(0)
    )
    stale_rate = share("stale_blocks", "blocks").alias("stale_rate")
    lost_to = coalesce("lost_to", array())
    return block_counts.select(
        "entity", "blocks", "stale_blocks", stale_rate, lost_to.alias("lost_to")
    )
