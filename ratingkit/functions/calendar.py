"""UTC calendar keys computed from epoch seconds.

Every expression here is plain integer and date arithmetic, so the result never
depends on ``spark.sql.session.timeZone``: ``hour(timestamp_seconds(x))`` would
shift with the session zone, and ``weekofyear`` is the ISO week, which is not
the seven-day block from 1 January used by the weekly reports.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86400
_EPOCH_DATE = "DATE '1970-01-01'"
_EPOCH_NTZ = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _epoch_days(seconds: Column) -> Column:
    return F.floor(seconds / SECONDS_PER_DAY).cast("int")


def utc_date(seconds: Column | str) -> Column:
    """Calendar date in UTC of an epoch-seconds column."""
    return F.date_add(F.expr(_EPOCH_DATE), _epoch_days(_col(seconds)))


def utc_year(seconds: Column | str) -> Column:
    return F.year(utc_date(seconds))


def utc_day_of_year(seconds: Column | str) -> Column:
    return F.dayofyear(utc_date(seconds))


def utc_week_of_year(seconds: Column | str) -> Column:
    """Seven-day block of the year, 1 January in week 1, 31 December in week 53."""
    return (F.floor((utc_day_of_year(seconds) - 1) / 7) + 1).cast("int")


def utc_hour(seconds: Column | str) -> Column:
    """Hour of day 0-23 in UTC."""
    return F.floor(F.pmod(_col(seconds), F.lit(SECONDS_PER_DAY)) / 3600).cast("int")


def epoch_to_timestamp_ntz(seconds: Column | str) -> Column:
    """Epoch seconds as a TIMESTAMP_NTZ that holds the UTC wall-clock time."""
    s = _col(seconds)
    interval = F.make_dt_interval(
        _epoch_days(s), F.lit(0), F.lit(0), F.pmod(s, F.lit(SECONDS_PER_DAY)).cast("decimal(18,6)")
    )
    return F.expr(_EPOCH_NTZ) + interval


def instant_to_utc_date(ts: Column | str) -> Column:
    """UTC calendar date of a TIMESTAMP (instant) column, whatever the session zone."""
    micros = F.unix_micros(_col(ts))
    return F.date_add(F.expr(_EPOCH_DATE), F.floor(micros / (SECONDS_PER_DAY * 1_000_000)).cast("int"))


def arrival_delay_micros(ingested_at: str, rated_epoch: str) -> Column:
    """Microseconds from a rating to its arrival, as a decimal: a corrupt epoch must not overflow."""
    return F.unix_micros(ingested_at).cast("decimal(20,0)") - F.col(rated_epoch).cast("decimal(20,0)") * 1_000_000
