"""Streaming sources and an idempotent micro-batch sink.

``BatchLog`` writes each micro-batch to its own ``batch_id=N`` folder.
Structured Streaming replays a batch after a failure with the same id and the
same rows, so a replay of a committed batch is skipped and the output is
exactly-once together with the query's checkpoint.  Aggregations run in update
mode, so each batch holds the new totals of the keys it changed; the serving
view takes every key's row from its latest batch, a partial aggregation that
never gathers a key's history in one place.

``compact`` stores that view once enough has changed.  Readers start from the
stored view and add the batches after it, so what they read follows the number
of keys, not the length of the history.  Older files stay but are not read.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratingkit.workspace import committed

#: New files that one micro-batch may take in, unless their number is given.
BATCH_BYTES = 64 << 30
#: The view is stored again when the rows changed since then reach this share of it.
CHANGED_SHARE = 0.25


def table_stream(spark: SparkSession, path: str, files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet files under ``path`` (a file or a folder) as they appear."""
    schema = spark.read.parquet(path).schema
    limit = ("maxFilesPerTrigger", files_per_trigger) if files_per_trigger else ("maxBytesPerTrigger", BATCH_BYTES)
    reader = spark.readStream.schema(schema).option(*limit)
    if _is_file(spark, path):
        parent, _, name = path.rstrip("/").rpartition("/")
        return reader.option("pathGlobFilter", name).parquet(parent)
    return reader.parquet(path)


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def _is_file(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs_path(spark, path)
    return bool(fs.isFile(hpath))


class BatchLog:
    """A ``foreachBatch`` writer of micro-batches into ``{path}/batch_id=N``.

    Every attempt writes to a folder of its own below that.  A batch with a
    finished attempt is skipped: a replay carries the same rows.  An attempt that
    stopped half way, even after some files were moved, is never read.
    """

    def __init__(self, path: str):
        self.path = path.rstrip("/")

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        target = f"{self.path}/batch_id={batch_id}"
        if committed(batch.sparkSession, target) is None:
            batch.write.parquet(f"{target}/attempt={uuid.uuid4().hex}")


class MultiBatchLog:
    """Several outputs of one micro-batch, each into its own ``BatchLog`` folder."""

    def __init__(self, outputs: dict[str, tuple[str, callable]]):
        self.outputs = outputs

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            for path, select in self.outputs.values():
                BatchLog(path)(select(batch), batch_id)
        finally:
            batch.unpersist()


def numbered(spark: SparkSession, path: str, after: int = -1) -> dict[int, str]:
    """Finished writes below the folders ``<name>=N`` of ``path`` with N greater than ``after``, by N."""
    fs, root = _fs_path(spark, path)
    names = [status.getPath().getName() for status in fs.listStatus(root)] if fs.exists(root) else []
    found = {int(name.partition("=")[2]): f"{path}/{name}" for name in names}
    return {n: done for n, folder in sorted(found.items()) if n > after and (done := committed(spark, folder))}


def read_log(spark: SparkSession, path: str, after: int = -1) -> DataFrame:
    """All rows of the finished batches after batch ``after``, with their ``batch_id``."""
    return spark.read.option("basePath", path).parquet(*numbered(spark, path, after).values()).drop("attempt")


def stored_view(spark: SparkSession, path: str) -> tuple[int, DataFrame | None]:
    """The view that was stored last, and the last batch in it."""
    views = numbered(spark, f"{path}_views")
    return (max(views), spark.read.parquet(views[max(views)])) if views else (-1, None)


def latest_per_key(spark: SparkSession, path: str, keys: Sequence[str]) -> DataFrame:
    """Every key's row from the latest batch that wrote it."""
    last, view = stored_view(spark, path)
    if view is not None and not numbered(spark, path, last):
        return view
    log = read_log(spark, path, last)
    if view is not None:
        log = log.unionByName(view.withColumn("batch_id", F.lit(last)))
    values = [c for c in log.columns if c not in (*keys, "batch_id")]
    latest = log.groupBy(*keys).agg(F.max_by(F.struct(*values), "batch_id").alias("_v"))
    return latest.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in values])


def compact(spark: SparkSession, path: str, keys: Sequence[str], share: float = CHANGED_SHARE) -> None:
    """Store the serving view if the rows written since it was stored last reach ``share`` of it."""
    last, view = stored_view(spark, path)
    batches = numbered(spark, path, last)
    if batches and (view is None or read_log(spark, path, last).count() >= share * view.count()):
        latest_per_key(spark, path, keys).write.parquet(f"{path}_views/upto={max(batches)}/{uuid.uuid4().hex}")


def run_available(stream: DataFrame, sink, checkpoint: str, mode: str = "update", name: str | None = None) -> None:
    """Process everything available now from the checkpointed position, then stop."""
    writer = stream.writeStream.outputMode(mode).foreachBatch(sink).option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
