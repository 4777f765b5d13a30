"""Small helpers shared by the text jobs."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BROADCAST_ROWS = 4_000_000

#: A word: a run of anything but space, tab, line feed, vertical tab, form feed and carriage return.
WORD = r"[^\x20\x09-\x0D]+"
GAP = r"[\x20\x09-\x0D]+"


def broadcast_if_small(df: DataFrame, rows: int = BROADCAST_ROWS) -> DataFrame:
    """Broadcast a stored table of a few short columns after counting it; a larger one is left to a shuffle join."""
    return F.broadcast(df) if df.count() <= rows else df


def slices(batch: pa.RecordBatch, column: str, size: int = 1 << 23) -> Iterator[pa.RecordBatch]:
    """Cut a batch so that the texts of each part stay near ``size`` characters; one row at least."""
    lengths = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_pylist()
    lo, total = 0, 0
    for i, n in enumerate(lengths):
        if i > lo and total + n > size:
            yield batch.slice(lo, i - lo)
            lo, total = i, 0
        total += n
    if lo < batch.num_rows:
        yield batch.slice(lo)
