"""Unit conversions and numeric guards."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

WEI_PER_ETH = 1e18
WEI_PER_GWEI = 1e9
USD_PER_ETH = 2000.0
FEATURE_WINDOW_HOURS = 24


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def wei_to_eth(c: str | Column) -> Column:
    """Wei (decimal or integer) to ETH as a double, as ``float(value) / 1e18``."""
    return col(c).cast("double") / F.lit(WEI_PER_ETH)


def wei_to_gwei(c: str | Column) -> Column:
    return col(c).cast("double") / F.lit(WEI_PER_GWEI)


def nan_to_null(c: str | Column) -> Column:
    """NaN becomes null, so that comparisons never see NaN (NaN > x is true in Spark)."""
    c = col(c)
    return F.when(F.isnan(c), F.lit(None).cast("double")).otherwise(c)


def finite_or_null(c: str | Column) -> Column:
    """NaN and both infinities become null."""
    c = col(c)
    bad = F.isnan(c) | (c == F.lit(float("inf"))) | (c == F.lit(float("-inf")))
    return F.when(bad, F.lit(None).cast("double")).otherwise(c)


def is_infinite(c: str | Column) -> Column:
    c = col(c)
    return (c == F.lit(float("inf"))) | (c == F.lit(float("-inf")))


def safe_ratio(num: Column, den: Column, default: float) -> Column:
    """``num / den`` when ``den > 0``, else ``default``; ANSI division never sees a zero."""
    return F.when(den > 0, num / F.when(den > 0, den)).otherwise(F.lit(default))


def utc_wall_clock(ts: str | Column) -> Column:
    """The timestamp shifted so that it reads as UTC wall-clock time in any session time zone."""
    return F.to_utc_timestamp(col(ts), F.current_timezone())


def utc_date(ts: str | Column) -> Column:
    """UTC calendar date of a timestamp, whatever the session time zone."""
    return F.to_date(utc_wall_clock(ts))
