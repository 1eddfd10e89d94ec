"""Tests for model accuracy on held-out data, data leakage and reproducibility."""

from __future__ import annotations

import random
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from ledgerloom.plans.models import queries
from ledgerloom.plans.models.anomalies import score_hours
from ledgerloom.plans.models.attribution import attribute_pools
from ledgerloom.plans.models.forecast import forecast_shares
from ledgerloom.plans.models.segments import FEATURES, segment_addresses
from ledgerloom.plans.sql import DOCUMENTS, IS_COINBASE, IS_SPENT, MINER, assign_windows
from ledgerloom.schemas import BTC_BLOCK, KNOWN_ADDRESSES, RAW_TRANSACTIONS
from ledgerloom.sources.dataset import Dataset
from tests.support import assert_rows_equal, create_df, to_sorted_rows, run_sql

POOLS_SQL = """(SELECT addr AS miner, min(owner) AS pool FROM known_addresses
            WHERE category = 'pool' AND owner IS NOT NULL GROUP BY addr)"""

SHARES_SQL = f"""
WITH blocks AS (FROM {assign_windows('btc_block')} LEFT JOIN {POOLS_SQL} USING (miner)),
hours AS (
    SELECT window_start, sum(rewards) AS whole,
           row_number() OVER (ORDER BY window_start) > 4 * count(*) OVER () // 5 AS is_test
    FROM blocks GROUP BY window_start HAVING whole > 0),
shares AS (
    SELECT *, (SELECT coalesce(sum(rewards), 0) FROM blocks
               WHERE window_start = h.window_start AND pool = h.pool)::DOUBLE / whole AS share
    FROM (SELECT *, unnest((SELECT list(DISTINCT pool) FROM {POOLS_SQL})) AS pool FROM hours) h)
SELECT window_start, pool, share, avg(share) FILTER (NOT is_test) OVER (PARTITION BY pool) AS mean,
       lag(share) OVER (PARTITION BY pool ORDER BY window_start) AS previous
FROM shares QUALIFY is_test
"""


@pytest.fixture(scope="module")
def sample(spark, samples):
    return Dataset(spark, str(samples / "sf0.1"))


def test_forecast_beats_both_baselines_without_lookahead(spark, monkeypatch, sample):
    forecasts = to_sorted_rows(queries.concentration_forecast(spark, sample.folder))
    expected = to_sorted_rows(run_sql(SHARES_SQL, sample.folder))
    assert_rows_equal([row[:3] for row in forecasts], [row[:3] for row in expected])
    actual, mean_baseline, lag_baseline = np.array([row[2:] for row in expected]).T
    predicted = np.array([row[3] for row in forecasts])
    assert 0 <= predicted.min() and predicted.max() <= 1
    assert np.mean((predicted - actual) ** 2) < min(
        np.mean((mean_baseline - actual) ** 2), np.mean((lag_baseline - actual) ** 2)
    )

    # Changing the data from a cutoff hour onward and repartitioning it must not affect forecasts up to that hour.
    cutoff_time = forecasts[len(forecasts) // 2][0]
    monkeypatch.setattr("ledgerloom.plans.models.forecast._STRETCH_HOURS", 205)
    miner_col = when(col("time") < cutoff_time, col("miner")).otherwise("newcomer")
    refit_forecasts = to_sorted_rows(
        forecast_shares(
            sample.blocks.withColumn("miner", miner_col).repartition(5),
            sample.known_addresses,
        )
    )
    assert [row[3] for row in refit_forecasts if row[0] <= cutoff_time] == [
        row[3] for row in forecasts if row[0] <= cutoff_time
    ]


def test_forecast_covers_every_test_hour_and_pool_on_fuzz_data(spark, tangled):
    forecasts = to_sorted_rows(queries.concentration_forecast(spark, tangled))
    assert_rows_equal(
        [row[:3] for row in forecasts],
        [row[:3] for row in to_sorted_rows(run_sql(SHARES_SQL, tangled))],
    )
    assert forecasts and all(0 <= row[3] <= 1 for row in forecasts)


def test_attribution_halves_majority_class_baseline_error(spark, sample):
    predictions = queries.pool_attribution(spark, sample.folder).toPandas()
    train = predictions[predictions.split == "train"]
    test = predictions[predictions.split == "test"]
    assert len(test) >= 100
    assert (test.predicted_pool != test.known_pool).sum() <= (
        test.known_pool != train.known_pool.mode()[0]
    ).sum() / 2


def test_attribution_predicts_training_label_for_every_malformed_coinbase(
    spark, tangled
):
    predictions = queries.pool_attribution(spark, tangled).collect()
    labels_sql = f"""
    SELECT txid, pool, CASE WHEN pool IS NULL THEN 'unlabelled' WHEN txid[-1] < '3' THEN 'test' ELSE 'train' END
    FROM {DOCUMENTS} LEFT JOIN {POOLS_SQL} ON miner = {MINER} WHERE {IS_COINBASE}"""
    assert_rows_equal([row[:3] for row in predictions], run_sql(labels_sql, tangled))
    assert {row.predicted_pool for row in predictions} <= {
        row.known_pool for row in predictions if row.split == "train"
    }


def test_attribution_uses_coinbase_tag_and_fits_on_training_rows_only(spark):
    def make_coinbase(txid: str, tag: str, addr: str) -> tuple:
        output = {"value": Decimal(1), "n": 0, "scriptpubkey": {"addresses": [addr]}}
        return txid, "b", 0, [{"coinbase": tag.encode().hex()}], [output], 100

    # Synthetic pool tags.
    tags = {"n": "/north/", "s": "南の池"}
    train_rows = [
        make_coinbase(f"{addr}{n}", tag, addr)
        for addr, tag in tags.items()
        for n in range(3, 9)
    ]
    eval_rows = [
        make_coinbase("x0", "..南の池", "n"),
        make_coinbase("x1", "./north/.", "held out"),
        make_coinbase("x9", "南の池", "unlisted"),
    ]
    pools = {"n": "North", "s": "South", "held out": "Unseen"}
    known_addresses_df = create_df(
        spark, KNOWN_ADDRESSES, [(addr, pool, "pool") for addr, pool in pools.items()]
    )
    predictions_df = attribute_pools(
        create_df(spark, RAW_TRANSACTIONS, train_rows + eval_rows), known_addresses_df
    ).where("split != 'train'")
    assert_rows_equal(
        predictions_df.select("txid", "predicted_pool"),
        [("x0", "South"), ("x1", "North"), ("x9", "South")],
    )
    assert_rows_equal(
        attribute_pools(
            create_df(spark, RAW_TRANSACTIONS, eval_rows), known_addresses_df
        ).select("predicted_pool"),
        [(None,)] * 3,
    )


@pytest.mark.parametrize("tables", ["sample", "tangled"])
def test_segments_are_compact_and_deterministic(spark, sample, tangled, tables):
    dataset = sample if tables == "sample" else Dataset(spark, tangled)
    segments_df = queries.address_segments(spark, dataset.folder)
    features_sql = f"""SELECT addr, ln(1 + count(*)), ln(1 + greatest(sum(val), 0)), avg({IS_SPENT}::INT)
                   FROM btc_vout o WHERE addr <> 'nonstandard' GROUP BY addr"""
    actual = to_sorted_rows(segments_df)
    expected = to_sorted_rows(run_sql(features_sql, dataset.folder))
    points = np.array([row[1:4] for row in actual])
    labels = np.array([row[4] for row in actual])
    assert segments_df.columns == ["addr", *FEATURES, "segment"]
    assert [row[0] for row in actual] == [row[0] for row in expected]
    assert np.allclose(points, [row[1:] for row in expected], rtol=1e-9, atol=1e-12)

    assert set(labels) == set(range(8))
    squared_distances = (
        (points[:, None] - [points[labels == label].mean(axis=0) for label in range(8)])
        ** 2
    ).sum(axis=2)
    assert np.mean(squared_distances.argmin(axis=1) == labels) >= 0.95
    assert (
        squared_distances[np.arange(len(points)), labels].sum()
        <= 0.25 * ((points - points.mean(axis=0)) ** 2).sum()
    )
    assert (
        to_sorted_rows(
            segment_addresses(
                dataset.inputs.repartition(3), dataset.outputs.repartition(7)
            )
        )
        == actual
    )


def test_injected_attacks_are_flagged_with_few_false_positives(spark):
    rng, blocks = random.Random(1), []

    def add_blocks(
        hour: int,
        num_heights: int,
        miner: str | None = None,
        empty_rate: float = 0.05,
        blocks_per_height: int = 1,
    ) -> None:
        for height in range(len(blocks), len(blocks) + num_heights):
            for _ in range(blocks_per_height):
                block_miner = miner or rng.choices("ABCDEFGHIJ", range(10, 0, -1))[0]
                ntx = 1 if rng.random() < empty_rate else 900
                blocks.append(
                    (
                        f"b{len(blocks)}",
                        height,
                        hour * 3600,
                        ntx,
                        block_miner,
                        Decimal("12.5"),
                    )
                )

    for hour in range(10, 1000):
        add_blocks(hour, sum(rng.random() < 0.1 for _ in range(60)))
    add_blocks(1, 9, miner="A")
    add_blocks(2, 4, blocks_per_height=2)
    add_blocks(3, 8, empty_rate=1)
    add_blocks(4, 60)
    add_blocks(5, 1, empty_rate=0)

    hourly_scores = score_hours(create_df(spark, BTC_BLOCK, blocks)).collect()
    causes = {
        row.window_start // 3600: row.cause for row in hourly_scores if row.is_anomaly
    }
    assert causes[1] in ("top_share", "miners")
    assert (causes[2], causes[3], causes[4]) == ("forks", "empty_blocks", "block_rate")
    assert 5 not in causes
    assert len(causes) <= 4 + len(hourly_scores) // 100


def test_mining_anomalies_scores_every_hour_on_fuzz_data(spark, tangled):
    hourly_scores = queries.mining_anomalies(spark, tangled).collect()
    expected = run_sql(
        f"SELECT window_start, count(*) FROM {assign_windows('btc_block')} GROUP BY ALL",
        tangled,
    )
    assert_rows_equal(
        [(row.window_start, row.blocks) for row in hourly_scores], expected
    )
    assert all(row.score >= 0 for row in hourly_scores)
