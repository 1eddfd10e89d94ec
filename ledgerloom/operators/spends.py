"""Link transaction inputs to the outputs they spend."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, lit, posexplode

from ledgerloom.functions.documents import first_address
from ledgerloom.schemas import BTC_VOUT, NONSTANDARD

# Join keys: an input's foreign key to the output it spends, and that output's primary key.
SPENT_OUTPUT_KEY = ["vin_txid", "vin_n"]
OUTPUT_KEY = BTC_VOUT.key


def filter_addressed_outputs(outputs: DataFrame) -> DataFrame:
    """Return outputs that pay to a standard address."""
    return outputs.filter(col("addr") != NONSTANDARD)


def as_spent_outputs(outputs: DataFrame) -> DataFrame:
    """Rename the output key columns to match the inputs' join key."""
    return outputs.withColumnsRenamed(dict(zip(OUTPUT_KEY, SPENT_OUTPUT_KEY)))


def resolve_inputs(
    inputs: DataFrame, outputs: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join each input to the output it spends to get its address and value."""
    return inputs.join(as_spent_outputs(outputs), SPENT_OUTPUT_KEY, how)


def get_referenced_outputs(inputs: DataFrame) -> DataFrame:
    """Return the distinct output keys (`txid`, `vout_n`) referenced by the inputs."""
    return inputs.select(*SPENT_OUTPUT_KEY).toDF(*OUTPUT_KEY).distinct()


def unspent(outputs: DataFrame, inputs: DataFrame) -> DataFrame:
    """Return outputs not referenced by any input (UTXOs)."""
    return outputs.join(get_referenced_outputs(inputs), OUTPUT_KEY, "left_anti")


def mark_spent(outputs: DataFrame, inputs: DataFrame) -> DataFrame:
    """Add `is_spent`, indicating whether any input references the output."""
    marked = outputs.join(
        get_referenced_outputs(inputs).withColumn("is_spent", lit(True)),
        OUTPUT_KEY,
        "left",
    )
    return marked.fillna({"is_spent": False})


def explode_inputs(transactions: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Return one row per input that references an output, with `txid`, `passthrough_cols`, `vin_txid` and `vin_n`."""
    entries = transactions.select(
        "txid", *passthrough_cols, explode("vin").alias("entry")
    )
    inputs = entries.selectExpr(
        "txid", *passthrough_cols, "entry.txid as vin_txid", "entry.vout as vin_n"
    )
    return inputs.dropna(subset=SPENT_OUTPUT_KEY)


def explode_outputs(transactions: DataFrame) -> DataFrame:
    """Return one row per output, including coinbase outputs, indexed by position. `addr` and `val` can be null."""
    entries = transactions.select("txid", posexplode("vout").alias("vout_n", "entry"))
    entry = col("entry")
    return entries.select(
        "txid",
        "vout_n",
        first_address(entry).alias("addr"),
        entry["value"].alias("val"),
    )
