"""Address ownership lookups based on the manually maintained list of known addresses."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat, lit

POOL = "pool"
THEFT = "theft"


def get_address_owners(
    known_addresses: DataFrame, category: str | None = None
) -> DataFrame:
    """Return one row per known `addr` with its minimum `owner` (nullable), optionally filtered by category."""
    addresses = (
        known_addresses
        if category is None
        else known_addresses.filter(col("category") == category)
    )
    return addresses.groupBy("addr").agg(F.min("owner").alias("owner"))


def get_miner_pools(known_addresses: DataFrame) -> DataFrame:
    """Return one row per payout address (`miner`) with its `pool` name, excluding unnamed pools."""
    return get_address_owners(known_addresses, POOL).dropna().toDF("miner", "pool")


def with_entity(df: DataFrame, known_addresses: DataFrame) -> DataFrame:
    """Add `entity`: 'pool:<pool>' if the miner belongs to a known pool, otherwise 'addr:<miner>'."""
    entity = coalesce(concat(lit("pool:"), "pool"), concat(lit("addr:"), "miner"))
    return (
        df.join(get_miner_pools(known_addresses), "miner", "left")
        .withColumn("entity", entity)
        .drop("pool")
    )
