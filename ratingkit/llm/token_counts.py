"""Token counts of whole documents with a SentencePiece model, without shuffling their words.

No piece of such a model holds a space after another character, so a text can
be cut at its spaces and the counts of the parts added up.  Counts come from two
tiers: a table of the most frequent parts, made once and broadcast, and a cache
in each Python worker for what the table misses.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratingkit.llm.tables import slices

TABLE_PARTS = 50_000
TASK_PARTS = 5_000
CACHED_PARTS = 1_000_000
MARK = "▁"  # how the model writes a space
WHOLE = -(1 << 60)  # makes the sum negative: the text must be encoded in one call


class PartCounts(dict):
    """Tokens of each part that stands between two spaces."""

    def __init__(self, model: bytes):
        from sentencepiece import SentencePieceProcessor

        self.model = SentencePieceProcessor(model_proto=model)

    def __missing__(self, part: str) -> int:
        if not part or part[0] == MARK or part[-1] == MARK:
            return WHOLE
        n = len(self.model.encode(part))
        if len(self) < CACHED_PARTS:
            self[part] = n
        return n

    def count(self, text: str) -> int:
        if not text:
            return 0
        n = sum(map(self.__getitem__, text.split(" ")))
        return n if n >= 0 else len(self.model.encode(text))


_COUNTS: dict[int, PartCounts] = {}


def frequent_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The most frequent parts of one task's texts; rare ones are forgotten when there are too many."""
    seen: Counter = Counter()
    for whole in batches:
        for batch in slices(whole, "text"):
            for text in batch.column("text").to_pylist():
                seen.update((text or "").split(" "))
                if len(seen) > CACHED_PARTS // 2:
                    seen = Counter(dict(seen.most_common(CACHED_PARTS // 10)))
    top = [x for x in seen.most_common(TASK_PARTS) if x[0] and len(x[0]) <= 64]
    yield pa.RecordBatch.from_arrays([pa.array([x[0] for x in top], pa.string()), pa.array([x[1] for x in top], pa.int64())], ["part", "n"])


def count_batches(batches: Iterator[pa.RecordBatch], model, table) -> Iterator[pa.RecordBatch]:
    key = zlib.crc32(model.value)
    if key not in _COUNTS:
        _COUNTS[key] = PartCounts(model.value)
    counts = _COUNTS[key]
    counts.update(table.value)
    for whole in batches:
        for batch in slices(whole, "text"):
            texts = batch.column("text").fill_null("")
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    pc.binary_length(texts).cast(pa.int64()),
                    pa.array([counts.count(x) for x in texts.to_pylist()], pa.int64()),
                ],
                ["doc_id", "n_bytes", "n_tokens"],
            )


def count_tokens(documents: DataFrame, model_file: str, limit: int = 4096) -> DataFrame:
    """UTF-8 bytes and tokens of every text, and whether it has more than ``limit`` tokens.

    The counts are those of the library for the whole text, without begin or
    end tokens.  A null or empty text has none.  Rows come back as they are:
    repeated rows and null ids stay, other columns are ignored.  The table of
    frequent parts has at most ``TABLE_PARTS`` entries; it only saves work and
    cannot change a count.
    """
    sc = documents.sparkSession.sparkContext
    with open(model_file, "rb") as file:
        model = file.read()
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    top = (
        texts.mapInArrow(frequent_parts, "part string, n long")
        .groupBy("part")
        .agg(F.sum("n").alias("n"))
        .orderBy(F.desc("n"), "part")
        .limit(TABLE_PARTS)
    )
    counts = PartCounts(model)
    table = {row.part: counts.count(row.part) for row in top.collect()}
    model, table = sc.broadcast(model), sc.broadcast(table)
    return texts.mapInArrow(
        lambda batches: count_batches(batches, model, table), "doc_id long, n_bytes long, n_tokens long"
    ).withColumn("over_limit", F.col("n_tokens") > limit)
