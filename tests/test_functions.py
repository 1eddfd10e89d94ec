"""Check exact arithmetic, time windows and strict JSON parsing against Python reference results."""

from __future__ import annotations

import json
from datetime import date
from decimal import Decimal
from fractions import Fraction

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, explode

from ledgerloom.functions.arithmetic import floor_div, magnitude_bucket, rounded_ratio
from ledgerloom.functions.calendar import Windows, utc_day
from ledgerloom.operators.documents import decode_transactions
from ledgerloom.operators.messages import decode, encode
from ledgerloom.schemas import BTC_VOUT
from tests.support import assert_rows_equal, create_df, get_physical_plan

ROUNDING_TIE_CASES = [
    (175, 1000),
    (25, 1000),
    (545, 1000),
    (1, 8),
    (5, 8),
    (-1, 8),
    (3, -8),
    (1, 0),
    (10**30 + 1, 8 * 10**30),
]


@settings(max_examples=5, deadline=None)
@given(
    st.lists(
        st.tuples(st.integers(-(10**15), 10**15), st.integers(-400, 400)), min_size=50
    )
)
@example(ROUNDING_TIE_CASES)
def test_ratios_are_rounded_half_even(spark, pairs):
    df = create_df(
        spark,
        "a decimal(38,0), b decimal(38,0)",
        [(Decimal(a), Decimal(b)) for a, b in pairs],
    )
    actual = [row[0] for row in df.select(rounded_ratio(col("a"), col("b"))).collect()]
    assert actual == [
        float(round(Fraction(100 * a, b))) / 100 if b else None for a, b in pairs
    ]


def test_pre_epoch_timestamps_are_floored(spark):
    df = create_df(spark, "time bigint", [(-1,), (0,), (86399,), (-86401,)])
    expected = [
        (-1, date(1969, 12, 31)),
        (0, date(1970, 1, 1)),
        (8639, date(1970, 1, 1)),
        (-8641, date(1969, 12, 30)),
    ]
    assert_rows_equal(df.select(floor_div("time", 10), utc_day()), expected)


def test_magnitude_buckets_are_monotonic(spark):
    magnitudes = [
        Decimal(digits).scaleb(power)
        for digits in (1, 2, 999, 1000, 1001)
        for power in range(-8, 14)
    ]
    amounts = sorted(
        [Decimal(0), *magnitudes, *(-magnitude for magnitude in magnitudes)]
    )
    df = create_df(spark, "amount decimal(26,8)", [(amount,) for amount in amounts])
    buckets = [row[0] for row in df.select(magnitude_bucket("amount", 1024)).collect()]
    assert buckets == sorted(buckets)


@pytest.mark.parametrize(
    ("seconds", "slide"), [(10, 10), (12, 4), (10, 4), (7, 3), (4, 10), (1, 1)]
)
def test_timestamps_are_assigned_to_containing_windows(spark, seconds, slide):
    windows = Windows(seconds, slide)
    times = range(-25, 26)
    windowed_df = create_df(spark, "time bigint", zip(times)).select(
        "time", explode(windows.starts(windows.pane("time")))
    )
    starts = [
        multiple * slide - (seconds if slide > seconds else 0)
        for multiple in range(-50, 50)
    ]
    assert_rows_equal(
        windowed_df,
        [
            (time, start)
            for time in times
            for start in starts
            if start <= time < start + seconds
        ],
    )


@pytest.mark.parametrize(("seconds", "slide"), [(0, None), (10, 0), (-5, 5)])
def test_window_duration_and_slide_must_be_positive(seconds, slide):
    with pytest.raises(ValueError, match="positive"):
        Windows(seconds, slide)


def make_vout_payload(**fields: str) -> bytes:
    """Build a btc_vout message payload, overriding the given fields with raw JSON text."""
    fields = {"txid": '"t"', "val": "1.5", "addr": '"a"', "vout_n": "0", **fields}
    return (
        "{" + ", ".join(f'"{name}": {text}' for name, text in fields.items()) + "}"
    ).encode()


# Synthetic messages, most of them intentionally malformed.
MESSAGE_CASES = [
    (make_vout_payload(), None, None, "1.5"),
    (b" \r\n" + make_vout_payload() + b"\n", None, None, "1.5"),
    (make_vout_payload(val="1e-08"), None, None, "0.00000001"),
    (make_vout_payload(val="99999999.99999999"), None, None, "99999999.99999999"),
    (make_vout_payload(val="0.123456789"), None, None, "0.12345679"),
    (make_vout_payload(val="9.007199254740993e7"), None, None, "90071992.54740993"),
    (make_vout_payload(val="1e-99999999"), None, None, "0"),
    (make_vout_payload(val="7"), None, None, "7"),
    (
        make_vout_payload(note=json.dumps("x" * 21_000_000), nested='{"val": "no"}'),
        None,
        None,
        "1.5",
    ),
    (make_vout_payload(val="100000000"), "wrong_type", "val", None),
    (make_vout_payload(val="1e400"), "wrong_type", "val", None),
    (make_vout_payload(val='"1.5"'), "wrong_type", "val", None),
    (make_vout_payload(val="true"), "wrong_type", "val", None),
    (make_vout_payload(txid="5"), "wrong_type", "txid", "1.5"),
    (make_vout_payload(addr='["a"]'), "wrong_type", "addr", "1.5"),
    (make_vout_payload(vout_n="1.0"), "wrong_type", "vout_n", "1.5"),
    (make_vout_payload(vout_n="2147483648"), "wrong_type", "vout_n", "1.5"),
    (make_vout_payload(txid="5", vout_n="null"), "missing_field", "vout_n", "1.5"),
    (make_vout_payload().replace(b"addr", b"Addr"), "missing_field", "addr", "1.5"),
    (b"{}", "missing_field", "txid", None),
    *[
        (payload, "unreadable", None, None)
        for payload in (
            None,
            b"",
            b"null",
            b"[" + make_vout_payload() + b"]",
            make_vout_payload()[:-1],
            make_vout_payload() + b"x",
            make_vout_payload() + b"]}",
            make_vout_payload() + b',{"__end_of_text":1}]} garbage',
            make_vout_payload() + b"," + make_vout_payload(),
            make_vout_payload()[:-1] + b",}",
            make_vout_payload(val="NaN"),
            make_vout_payload(val="01"),
            make_vout_payload().replace(b'"', b"'"),
            make_vout_payload().replace(b'"a"', b'"\xff"'),
        )
    ],
]


def test_messages_are_decoded_strictly(spark):
    rows = [
        (case_id, "btc_vout", payload)
        for case_id, (payload, *_) in enumerate(MESSAGE_CASES)
    ]
    messages_df = create_df(
        spark,
        "number int, topic string, value binary",
        [*rows, (-1, "BTC_VOUT", make_vout_payload())],
    )
    expected = [
        (case_id, reason, field, val and Decimal(val))
        for case_id, (_, reason, field, val) in enumerate(MESSAGE_CASES)
    ]
    expected.append((-1, "unknown_topic", None, None))
    assert_rows_equal(
        decode(messages_df).select("number", "reason", "field", "val"), expected
    )


def test_filter_on_decoded_fields_does_not_reparse_json(spark):
    messages_df = spark.range(1).selectExpr(
        "string(id) as topic", "binary(string(id)) as value"
    )
    assert (
        get_physical_plan(
            decode(messages_df).filter("reason is null and val > 1")
        ).count("from_json(StructField(items")
        == 1
    )


def test_document_amounts_preserve_precision_in_any_notation(spark):
    payload = '{"vout": [{"value": 9.007199254740993e7}, null, {"value": 2}, {"value": true}, {"value": 1e9}]}'
    decoded_df = decode_transactions(
        create_df(spark, "text string", [(payload,)]), col("text")
    )
    assert decoded_df.select("vout.value").first()[0] == [
        Decimal("90071992.54740993"),
        None,
        2,
        None,
        None,
    ]


def test_amounts_preserve_precision_alongside_strings_and_extreme_exponents(spark):
    # Synthetic values; all but the last two are intentionally corrupted.
    values = [
        '"1e-99999999"',
        r'"a\": \\"',
        "1e-99999999",
        "1E+99999999",
        "9.007199254740993e7",
        "25e-000000001",
    ]
    payload = (
        '{"vout": [' + ", ".join(rf'{{"value" : {value}}}' for value in values) + "]}"
    )
    decoded_df = decode_transactions(
        create_df(spark, "text string", [(payload,)]), col("text")
    )
    assert decoded_df.select("vout.value").first()[0] == [
        None,
        None,
        0,
        None,
        Decimal("90071992.54740993"),
        2.5,
    ]


def test_encode_rejects_non_ledger_tables(spark):
    with pytest.raises(ValueError, match="not a ledger table"):
        encode(create_df(spark, BTC_VOUT, []), "monitor_data")
