"""Column expressions over the `vin` and `vout` arrays of a transaction document."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, get, lit, size

from ledgerloom.schemas import NONSTANDARD


def is_coinbase() -> Column:
    """Return whether the transaction is a coinbase: it has exactly one input, with a non-null `coinbase` field."""
    return (size("vin") == 1) & get("vin", 0)["coinbase"].isNotNull()


def first_address(output: Column) -> Column:
    """Return the address an output is attributed to: the first one listed, or null if there is none."""
    return get(output["scriptpubkey"]["addresses"], 0)


def address_or_nonstandard(output: Column) -> Column:
    """Return an output's first address, or 'nonstandard' if it has none."""
    return coalesce(first_address(output), lit(NONSTANDARD))


def miner() -> Column:
    """Return a coinbase transaction's miner: the address of its first output. Later outputs are ignored."""
    return first_address(get("vout", 0)).alias("miner")


def rewards() -> Column:
    """Return a coinbase transaction's reward: the value of its first output."""
    return get("vout", 0)["value"].alias("rewards")
