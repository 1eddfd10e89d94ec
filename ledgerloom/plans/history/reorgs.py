"""SCD Type 2 history of the main-chain block at each height."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, explode, expr, lit, sequence, struct, when

from ledgerloom.operators.keyed import skew_join
from ledgerloom.operators.ordered import (
    preceding_max,
    row_number,
    with_running_aggregates,
)
from ledgerloom.scratch import stage


def build_main_chain_history(index_changes: DataFrame) -> DataFrame:
    """Return one row per validity interval of a hash at a height, with its replacement and reverted confirmations."""
    changes = index_changes.selectExpr(
        "change_id", "changed_at", "height", "if(connected, hash, null) as hash"
    )
    changes = stage(
        with_running_aggregates(
            stage(changes.distinct()), [], ["change_id"], position=row_number()
        )
    )
    with_previous = with_running_aggregates(
        changes,
        ["height"],
        ["position"],
        before=preceding_max(struct("position", "hash")),
    )
    transitions = stage(
        with_previous.filter("hash is distinct from before.hash").drop("before")
    )

    # In descending order, the next transition is the preceding row with the maximum negated position.
    transition = struct((-col("position")).alias("back"), "changed_at", "hash")
    lead_aggregates = {
        "ending": preceding_max(transition),
        "successor": preceding_max(when(col("hash").isNotNull(), transition)),
    }
    intervals = stage(
        with_running_aggregates(
            transitions, ["height"], [desc("position")], **lead_aggregates
        ).filter("hash is not null")
    )
    expired_intervals = intervals.filter("ending is not null").selectExpr(
        "position", "-ending.back as end"
    )
    return intervals.join(
        _compute_range_max_heights(changes, expired_intervals), "position", "left"
    ).selectExpr(
        "change_id",
        "height",
        "hash",
        "changed_at as valid_from",
        "ending.changed_at as valid_to",
        "tip - height + 1 as confirmations",
        "successor.hash as replaced_by",
    )


def _compute_range_max_heights(changes: DataFrame, ranges: DataFrame) -> DataFrame:
    """Return the maximum connected height (`tip`) in each half-open range [`position`, `end`).

    Heights are pre-aggregated into aligned power-of-two segments, as in a segment tree. The first and last
    fully contained segments from every level together cover a range, which avoids joining it to all its changes.
    """
    levels = explode(sequence(lit(0), lit(changes.count().bit_length()))).alias("level")
    connected = changes.filter("hash is not null").select("position", "height", levels)
    segment_tips = connected.groupBy(
        "level", expr("position >> level").alias("stretch")
    ).agg(F.max("height").alias("tip"))
    segment_bounds = ranges.select("*", levels)
    segment_bounds = segment_bounds.selectExpr(
        "*", "((position - 1) >> level) + 1 as low", "(end >> level) - 1 as high"
    )
    covering_segments = segment_bounds.filter("low <= high").selectExpr(
        "position", "level", "explode(array(low, high)) as stretch"
    )
    return (
        skew_join(covering_segments, segment_tips, ["level", "stretch"])
        .groupBy("position")
        .agg(F.max("tip").alias("tip"))
    )
