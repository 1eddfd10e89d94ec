"""Check concentration metrics against hand-computed values and exact fraction arithmetic."""

from __future__ import annotations

import random
from decimal import Decimal
from fractions import Fraction

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ledgerloom.functions.calendar import Windows
from ledgerloom.operators.concentration import compute_concentration
from ledgerloom.operators.monitor import monitor
from ledgerloom.plans.mining.attacks import score_consecutive_wins, reversal_chance
from ledgerloom.plans.mining.daily import compute_decentralization_indexes
from ledgerloom.plans.mining.rolling import compute_rolling_concentration
from ledgerloom.plans.mining.runs import find_majority_episodes
from ledgerloom.plans.mining.series import (
    backfill_monitor,
    compute_gini_with_idle_miners,
)
from ledgerloom.schemas import BTC_BLOCK, KNOWN_ADDRESSES, MONITOR_DATA
from ledgerloom.sources.keyed_table import KeyedTable
from tests.support import assert_rows_equal, create_df

EXPECTED_RATIOS = {
    "12.5": (0.0, 1.0),
    "12.5 12.5 12.5": (0.0, 0.33),
    "12.5 25 37.5": (0.22, 0.5),
    "12.5 62.5": (0.33, 0.83),
    "7.5 12.5": (0.12, 0.62),
    "13 27": (0.18, 0.68),
    "0 12.5": (0.5, 1.0),
    "0 0 12.5 62.5": (0.67, 0.83),
    "0 0": (None, None),
}

EDGE_CASE_AMOUNTS = (
    st.integers(0, 3) | st.integers(10**9, 10**9 + 99) | st.integers(0, 10**20)
)


def compute_concentration_ratios(
    amounts: list[int],
) -> tuple[float | None, float | None]:
    """Return the Gini index, computed from the mean absolute difference, and the largest share."""
    if not sum(amounts):
        return None, None
    gini = Fraction(
        sum(abs(a - b) for a in amounts for b in amounts),
        2 * len(amounts) * sum(amounts),
    )
    return float(round(gini, 2)), float(round(Fraction(max(amounts), sum(amounts)), 2))


def create_blocks_df(spark, *blocks):
    """Create a DataFrame of blocks at consecutive heights from (time, miner, rewards) tuples."""
    rows = [
        (f"b{height}", height, time, 1, miner, Decimal(reward))
        for height, (time, miner, reward) in enumerate(blocks)
    ]
    return create_df(spark, BTC_BLOCK, rows)


def test_ratios_match_hand_computed_values(spark):
    amounts_df = create_df(
        spark,
        "name string, x decimal(26,8)",
        [(name, Decimal(x)) for name in EXPECTED_RATIOS for x in name.split()],
    )
    metrics_df = compute_concentration(amounts_df, ["name"], "x").select(
        "name", "gini_index", "max_hash_rate"
    )
    assert_rows_equal(
        metrics_df, [(name, *expected) for name, expected in EXPECTED_RATIOS.items()]
    )


@settings(max_examples=5, deadline=None)
@given(st.lists(st.lists(EDGE_CASE_AMOUNTS, min_size=1), min_size=20))
def test_ratios_are_exact_and_scale_invariant(spark, groups):
    cases = [
        (group_id, scale, group)
        for group_id, group in enumerate(groups)
        for scale in (1, 977)
    ]
    rows = [
        (group_id, scale, Decimal(x * scale).scaleb(-8))
        for group_id, scale, group in cases
        for x in group
    ]
    metrics_df = compute_concentration(
        create_df(spark, "number int, scale int, x decimal(26,8)", rows),
        ["number", "scale"],
        "x",
    )
    expected = [
        (group_id, scale, *compute_concentration_ratios(group))
        for group_id, scale, group in cases
    ]
    assert_rows_equal(
        metrics_df.select("number", "scale", "gini_index", "max_hash_rate"), expected
    )


def test_rank_weighted_sum_is_exact_for_large_group(spark):
    num_holders = 300_000
    amounts_df = spark.range(num_holders).selectExpr(
        "'all' as name", "cast(90000000 + id div 3 as decimal(26,8)) as x"
    )
    expected = (
        sum(
            (2 * position + 1) * (90_000_000 + position // 3)
            for position in range(num_holders)
        )
        * 10**8
    )
    assert compute_concentration(amounts_df, ["name"], "x").first().ranked == expected


@pytest.mark.parametrize("rivals", [0, 6000])
def test_rolling_windows_match_brute_force_with_and_without_skew(spark, rivals):
    rng = random.Random(rivals)
    heights = [*range(-5, 40), 7, 7, 7, 90]
    blocks = [
        (rng.choice(heights), rng.choice("ABCDEa"), rng.choice([0, 5, 5, 9, -2]))
        for _ in range(90)
    ]
    blocks += [
        (20, f"rival{rng.randrange(300)}", rng.randrange(99_999_999))
        for _ in range(rivals)
    ]
    blocks_df = create_df(
        spark, "height bigint, miner string, rewards decimal(16,8)", blocks
    )
    expected = []
    for end in {height for height, _, _ in blocks}:
        window = [
            (miner, reward)
            for height, miner, reward in blocks
            if end - 6 < height <= end
        ]
        totals = [
            sum(reward for miner, reward in window if miner == name)
            for name in dict(window)
        ]
        expected.append(
            (end, len(window), len(totals), *compute_concentration_ratios(totals))
        )
    assert_rows_equal(compute_rolling_concentration(blocks_df, length=6), expected)


def test_idle_miners_count_as_zero(spark):
    blocks_df = create_blocks_df(
        spark, (0, "X", "1"), (0, "Y", "1"), (3600, "A", "12.5"), (3600, "B", "62.5")
    )
    assert_rows_equal(
        compute_gini_with_idle_miners(blocks_df, Windows()),
        [(0, 3600, 2, 2, 0.0, 0.0), (3600, 7200, 2, 4, 0.33, 0.67)],
    )


def test_majority_threshold_excludes_exactly_51_percent(spark):
    blocks_df = create_blocks_df(
        spark,
        (0, "A", "51"),
        (0, "B", "49"),
        (86400, "A", "51.00000001"),
        (86400, "B", "49"),
    )
    assert_rows_equal(
        find_majority_episodes(blocks_df).select("miner", "episode_start"),
        [("A", 86400)],
    )
    assert [
        row.control_miners
        for row in compute_decentralization_indexes(blocks_df).orderBy("day").collect()
    ] == [2, 1]


def test_six_confirmation_reversal_is_unlikely_at_10_percent_hash_rate(spark):
    blocks_df = create_blocks_df(
        spark,
        *[(0, miner, "1") for miner in "ABCDEFGHIJ"],
        (86400, "A", "1"),
        (86400, "B", "1"),
    )
    daily_rows = (
        reversal_chance(blocks_df, create_df(spark, KNOWN_ADDRESSES, []))
        .orderBy("day")
        .collect()
    )
    assert [row.reversal_chance for row in daily_rows] == [
        pytest.approx(0.00059, abs=5e-6),
        1.0,
    ]


def test_only_selfish_miner_has_high_z_score(spark):
    miners = "".join(
        random.Random(1).choices(
            ["A", "A", "A", "B", "B", "C", "D", "E", "F", "SS"], k=900
        )
    )
    scores_df = score_consecutive_wins(
        create_blocks_df(spark, *[(0, miner, "1") for miner in miners]),
        create_df(spark, KNOWN_ADDRESSES, []),
    )
    assert_rows_equal(scores_df.filter("z_score > 4").select("entity"), [("addr:S",)])


def test_window_aligns_to_period_end_when_slide_exceeds_duration(spark):
    blocks_df = create_blocks_df(
        spark, (10, "A", "1"), (40, "B", "1"), (59, "C", "3"), (60, "D", "1")
    )
    assert_rows_equal(
        monitor(blocks_df, Windows(20, 60)), [(40, 60, 49, 0.25, 0.75, 2, 2, 4)]
    )


def test_monitor_tolerates_timestamps_at_bigint_limits(spark):
    blocks_df = create_blocks_df(
        spark,
        (2**63 - 1, "A", "1"),
        (-(2**63), "A", "1"),
        (2**62, "A", "1"),
        (2**62 + 1, "A", "1"),
    )
    assert_rows_equal(monitor(blocks_df).select("time", "blocks"), [(2**62, 2)])


def test_backfill_does_not_overwrite_existing_windows(spark, tmp_path):
    monitor_table = KeyedTable(spark, str(tmp_path), MONITOR_DATA)
    backfill_monitor(create_blocks_df(spark, (0, "A", "1")), monitor_table)
    backfill_monitor(
        create_blocks_df(spark, (0, "A", "1"), (1, "B", "1"), (3600, "B", "1")),
        monitor_table,
    )
    assert_rows_equal(
        monitor_table.read().select("window_start", "blocks"), [(0, 1), (3600, 1)]
    )
