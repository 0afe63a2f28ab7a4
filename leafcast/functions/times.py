"""Exact time arithmetic that does not depend on the session time zone.

Event times are either timestamps or, when parsed directly from raw lines, epoch seconds stored as doubles.
Doubles preserve events whose client clock skew puts them outside the valid timestamp range.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql.functions import expr
from pyspark.sql.types import DataType, NumericType

from leafcast.functions import sql

MICROS_PER_DAY = 86_400_000_000

# Epoch seconds at the start of years 1 and 10000.
MIN_EPOCH_SECS = -62_135_596_800
MAX_EPOCH_SECS_EXCLUSIVE = 253_402_300_800

# Rounding doubles at or above these limits is unnecessary and could overflow.
_MICROS_PRECISION_LIMIT = 2**33
_FRACTIONAL_PRECISION_LIMIT = 2**52


def timestamp_literal(value: datetime) -> Column:
    return expr(sql.literal(value))


def whole_seconds_between(earlier: str, later: str, time_type: DataType) -> Column:
    """Return elapsed seconds rounded down, as a double for epoch inputs. Assumes ``later >= earlier``."""
    elapsed_sql = f"{later} - {earlier}"
    if isinstance(time_type, NumericType):
        return expr(
            f"IF({elapsed_sql} < {_FRACTIONAL_PRECISION_LIMIT}, floor({elapsed_sql}), {elapsed_sql})"
        )
    return expr(f"CAST({elapsed_sql} AS BIGINT)")


def days_between(earlier: str, later: str, time_type: DataType) -> Column:
    """Return the fractional days (86400 seconds each) between two time columns, at microsecond precision."""
    if not isinstance(time_type, NumericType):
        return expr(
            f"rint(double(CAST({later} - {earlier} AS DECIMAL(18, 6))) * 1e6) / {MICROS_PER_DAY}"
        )
    has_micros_precision = (
        f"greatest(abs({earlier}), abs({later})) < {_MICROS_PRECISION_LIMIT}"
    )
    exact_days_sql = f"(rint({later} * 1e6) - rint({earlier} * 1e6)) / {MICROS_PER_DAY}"
    return expr(
        f"IF({has_micros_precision}, {exact_days_sql}, ({later} - {earlier}) / 86400)"
    )


def round_to_micros(epoch_secs: str) -> Column:
    """Round a column of epoch seconds to microseconds, matching timestamp precision."""
    return expr(
        f"IF(abs({epoch_secs}) < {_MICROS_PRECISION_LIMIT}, ({_epoch_micros_sql(epoch_secs)}) / 1e6, {epoch_secs})"
    )


def epoch_seconds(timestamp: str) -> Column:
    return expr(
        f"double(CAST({timestamp} - TIMESTAMP_NTZ '1970-01-01' AS DECIMAL(18, 6)))"
    )


def timestamp_from_epoch(epoch_secs: str) -> Column:
    """Convert a column of epoch seconds to the nearest UTC timestamp, or null outside years 1 to 9999."""
    return expr(
        f"""CASE WHEN {epoch_secs} >= {MIN_EPOCH_SECS} AND {epoch_secs} < {MAX_EPOCH_SECS_EXCLUSIVE}
            THEN TIMESTAMP_NTZ '1970-01-01' + INTERVAL '0.000001' SECOND * ({_epoch_micros_sql(epoch_secs)}) END"""
    )


def _epoch_micros_sql(epoch_secs: str) -> str:
    whole_secs = f"floor({epoch_secs})"
    return f"{whole_secs} * 1000000 + bigint(rint(({epoch_secs} - {whole_secs}) * 1e6))"
