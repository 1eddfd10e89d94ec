"""Date and time window expressions over Unix seconds, independent of the session time zone."""

from __future__ import annotations

from math import gcd

from pyspark.sql import Column
from pyspark.sql.functions import date_from_unix_date, lit, sequence, unix_micros, when

from ledgerloom.functions.arithmetic import column, floor_div, floor_to_multiple

SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400

_MAX_BIGINT = 2**63 - 1


def utc_day(time: Column | str = "time") -> Column:
    """Return the UTC date of a timestamp, aliased as `day`."""
    return date_from_unix_date(floor_div(time, SECONDS_PER_DAY).cast("int")).alias(
        "day"
    )


def floor_to_hour(time: Column | str = "time") -> Column:
    """Floor a timestamp to the start of its hour, aliased as `window_start`."""
    return floor_to_multiple(time, SECONDS_PER_HOUR).alias("window_start")


def arrival_seconds() -> Column:
    """Return a message's broker arrival time: its `timestamp`, floored to Unix seconds."""
    return floor_div(unix_micros("timestamp"), 1_000_000)


class Windows:
    """Half-open windows of duration `seconds` that advance by `slide` seconds (tumbling by default).

    Windows start at multiples of the slide. If the slide is longer than the window, they end at
    those multiples instead, so each window covers the last `seconds` of its slide interval.
    """

    def __init__(
        self, seconds: int = SECONDS_PER_HOUR, slide: int | None = None
    ) -> None:
        self.seconds = seconds
        self.slide = seconds if slide is None else slide
        if self.seconds <= 0 or self.slide <= 0:
            raise ValueError(
                f"window and slide must be positive, got {self.seconds} and {self.slide}"
            )
        self.offset = max(self.slide - self.seconds, 0)

    @property
    def tumbling(self) -> bool:
        return self.slide == self.seconds

    def pane(self, time: Column | str) -> Column:
        """Return the start of the pane containing `time`. A pane is an interval that no window boundary splits."""
        return floor_to_multiple(time, gcd(self.seconds, self.slide))

    def first_start(self, time: Column | str) -> Column:
        """Return the start of the first window that ends after `time`."""
        return self._last_start(column(time) - self.seconds) + self.slide

    def starts(self, time: Column | str) -> Column:
        """Return the starts of all windows containing `time`, or null if it falls between two windows."""
        first = self.first_start(time)
        last = self._last_start(column(time))
        return when(
            first <= last, sequence(first, last, lit(self.slide).cast("bigint"))
        )

    def can_hold(self, time: Column | str) -> Column:
        """Return whether the window bounds for `time` fit in a bigint without overflow."""
        max_time = _MAX_BIGINT - self.seconds - 2 * self.slide
        return column(time).between(-max_time, max_time)

    def _last_start(self, time: Column) -> Column:
        return floor_to_multiple(time - self.offset, self.slide) + self.offset


HOURLY_WINDOWS = Windows(SECONDS_PER_HOUR)
