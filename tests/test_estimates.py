"""Check approximate aggregations against exact results to verify their error bounds."""

from __future__ import annotations

import random
from bisect import bisect_left, bisect_right
from decimal import Decimal

import pytest

from ledgerloom.plans.estimates import queries
from ledgerloom.plans.estimates.daily import PERCENTILES
from ledgerloom.plans.sql import RESOLVED_INPUTS, day
from tests.support import to_sorted_rows, run_sql, write_tables


@pytest.fixture(scope="module", params=["sample", "tangled", "one crowded day"])
def folder(request, spark, samples, tangled, tmp_path_factory):
    if request.param != "one crowded day":
        return str(samples / "sf0.1") if request.param == "sample" else tangled
    # Generate far more values than any sketch retains; about a third are identical.
    rng = random.Random(1)
    satoshis = [
        rng.choice([10**8, rng.randrange(10**5), rng.randrange(10**9)])
        for _ in range(120_000)
    ]
    amounts = [Decimal(value).scaleb(-8) for value in satoshis]
    outputs = [("t", amount, f"a{n}", n) for n, amount in enumerate(amounts)]
    return write_tables(
        tmp_path_factory.mktemp("crowded"),
        btc_tx_meta=[("t", "b", 0)],
        btc_vout=outputs,
    )


def collect_values_by_day(data_dir: str, column: str, subquery: str) -> dict:
    return dict(
        to_sorted_rows(
            run_sql(
                f"SELECT day, list({column} ORDER BY {column}) FROM ({subquery}) GROUP BY day",
                data_dir,
            )
        )
    )


def test_active_address_counts_are_within_five_percent(spark, as_on_a_cluster, folder):
    addresses_sql = f"(SELECT txid, addr FROM btc_vout UNION SELECT txid, addr FROM {RESOLVED_INPUTS})"
    daily_sql = f"SELECT {day()} AS day, addr FROM {addresses_sql} JOIN btc_tx_meta USING (txid) WHERE addr <> 'nonstandard'"
    addrs_by_day = collect_values_by_day(folder, "addr", daily_sql)
    actual = to_sorted_rows(queries.approx_active_addresses(spark, folder))
    assert [row[0] for row in actual] == list(addrs_by_day)
    for date, *estimates in actual:
        for window_days, estimate in zip((1, 30, 10**6), estimates, strict=True):
            exact = len(
                {
                    addr
                    for other in addrs_by_day
                    if 0 <= (date - other).days < window_days
                    for addr in addrs_by_day[other]
                }
            )
            assert abs(estimate - exact) <= max(0.05 * exact, 2)


def test_quantiles_are_observed_values_within_half_percent_rank_error(
    spark, as_on_a_cluster, folder
):
    amounts_by_day = collect_values_by_day(
        folder,
        "val",
        f"SELECT {day()} AS day, val FROM btc_vout JOIN btc_tx_meta USING (txid)",
    )
    actual = to_sorted_rows(queries.approx_output_quantiles(spark, folder))
    assert [row[:2] for row in actual] == [
        (date, percentile) for date in amounts_by_day for percentile in PERCENTILES
    ]
    assert actual == sorted(actual, key=lambda row: (row[0], row[3]))
    for date, percentile, num_outputs, val in actual:
        lower_rank = bisect_left(amounts_by_day[date], val)
        upper_rank = bisect_right(amounts_by_day[date], val)
        assert num_outputs == len(amounts_by_day[date])
        assert lower_rank < upper_rank
        assert 200 * lower_rank <= (2 * percentile + 1) * num_outputs
        assert 200 * upper_rank >= (2 * percentile - 1) * num_outputs


def test_receipt_gini_is_within_absolute_tolerance(spark, folder):
    receipts_sql = f"""SELECT {day()} AS day, sum(val) AS x FROM btc_vout JOIN btc_tx_meta USING (txid)
                   WHERE addr <> 'nonstandard' GROUP BY day, addr HAVING x > 0"""
    totals_by_day = collect_values_by_day(folder, "x", receipts_sql)
    actual = to_sorted_rows(queries.approx_receipt_gini(spark, folder))
    assert [row[:3] for row in actual] == [
        (date, len(totals), sum(totals)) for date, totals in totals_by_day.items()
    ]
    for date, n, received, gini in actual:
        exact = (
            float(
                2
                * sum(i * x for i, x in enumerate(totals_by_day[date], 1))
                / (n * received)
            )
            - 1
            - 1 / n
        )
        assert 0 <= gini <= 1
        assert gini == pytest.approx(exact, abs=0.01)
