"""Text helpers used by the parsers and by display labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def ascii_int64(s: Column) -> Column:
    """The value of an ASCII digit string that fits a signed 64-bit integer, else NULL.

    ``try_cast`` alone would also accept a sign, blanks or non-ASCII digits.
    """
    return F.when(s.rlike(r"\A[0-9]+\z"), s.try_cast("bigint"))


def remove_first(s: Column, literal: str) -> Column:
    """Remove only the first occurrence of ``literal`` (case-sensitive).

    ``regexp_replace`` would remove every occurrence.
    """
    pos = F.instr(s, literal)
    head = F.substring_index(s, literal, 1)
    tail = s.substr(pos + len(literal), F.length(s) + 1)
    return F.when(pos > 0, F.concat(head, tail)).otherwise(s)


def truncate_label(s: Column, width: int = 20, ellipsis: str = "...") -> Column:
    """Cut a string longer than ``width`` code points to ``width - len(ellipsis)`` plus the ellipsis."""
    keep = width - len(ellipsis)
    return F.when(F.char_length(s) > width, F.concat(F.substring(s, 1, keep), F.lit(ellipsis))).otherwise(s)
