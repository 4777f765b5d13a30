"""Column expressions shared by the jobs."""

from ratingkit.functions.calendar import (
    epoch_to_timestamp_ntz,
    instant_to_utc_date,
    utc_date,
    utc_day_of_year,
    utc_hour,
    utc_week_of_year,
    utc_year,
)
from ratingkit.functions.text import (
    ascii_int64,
    remove_first,
    truncate_label,
)

__all__ = [
    "ascii_int64",
    "epoch_to_timestamp_ntz",
    "instant_to_utc_date",
    "remove_first",
    "truncate_label",
    "utc_date",
    "utc_day_of_year",
    "utc_hour",
    "utc_week_of_year",
    "utc_year",
]
