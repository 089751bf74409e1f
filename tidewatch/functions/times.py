"""Epoch arithmetic that does not depend on the session's time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

UNITS_PER_SECOND = {"seconds": 1, "milliseconds": 1_000, "microseconds": 1_000_000}
SECONDS_PER_DAY = 86_400
START_OF_YEAR_10000 = 253_402_300_800
LONG_MIN, LONG_MAX = -(2**63), 2**63 - 1


def floor_to(value: Column, step: int) -> Column:
    """Round an integer toward negative infinity to a multiple of ``step``."""
    return value - F.pmod(value, F.lit(step))


def floor_div(value: Column, divisor: int) -> Column:
    """Perform exact integer floor division."""
    return F.call_function("div", value, F.lit(divisor)) - (value % divisor < 0).cast(
        "int"
    )


def saturating_subtract(epoch: Column, duration: int) -> Column:
    """Subtract a non-negative ``duration`` from ``epoch``, clamping the result at ``LONG_MIN``."""
    return F.when(epoch < LONG_MIN + duration, LONG_MIN).otherwise(epoch - duration)


def is_valid_epoch(epoch: Column, unit: str = "seconds") -> Column:
    """Check whether an epoch value falls within the years 1970 to 9999."""
    return (epoch >= 0) & (epoch < START_OF_YEAR_10000 * UNITS_PER_SECOND[unit])


def event_time(
    epoch: Column, unit: str = "seconds", *, whole_seconds: bool = False
) -> Column:
    """Convert an epoch value to a timestamp, returning null outside the years 1970 to 9999."""
    adjusted_epoch = floor_to(epoch, UNITS_PER_SECOND[unit]) if whole_seconds else epoch
    micros = adjusted_epoch.cast("bigint") * (
        UNITS_PER_SECOND["microseconds"] // UNITS_PER_SECOND[unit]
    )
    return F.when(is_valid_epoch(epoch, unit), F.timestamp_micros(micros))


def utc_date(epoch_seconds: Column) -> Column:
    return F.date_from_unix_date(floor_div(epoch_seconds, SECONDS_PER_DAY).cast("int"))


def add_seconds(timestamp: Column, seconds: float) -> Column:
    return F.timestamp_micros(
        F.unix_micros(timestamp) + round(seconds * UNITS_PER_SECOND["microseconds"])
    )
