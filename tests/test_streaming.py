"""Streaming jobs: the same rows as a batch statement, over many micro-batches and across restarts."""

from __future__ import annotations

import glob
import os
import shutil

import pytest
from pyspark.sql import functions as F

from ratingkit.plans.reference import reference_sql
from ratingkit.sources import tables
from ratingkit.streaming import aggregates, jobs
from ratingkit.streaming.sinks import BatchLog, compact, latest_per_key, read_log
from tests.oracle import assert_same

STREAM_JOBS = [
    "stream_rating_ingest",
    "stream_current_ratings",
    "stream_hourly_counts",
    "stream_daily_counts",
    "stream_movie_running_stats",
    "stream_late_arrivals",
]


@pytest.mark.parametrize("name", STREAM_JOBS)
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_stream_jobs_match_batch_sql(spark, request, name, which):
    folder = request.getfixturevalue(which)
    assert_same(getattr(jobs, name)(spark, folder), folder, reference_sql(name))


def _split_files(spark, df, order, n, folder):
    """Write ``df`` as ``n`` Parquet files in ``order`` and return their paths in that order."""
    df.repartitionByRange(n, order).sortWithinPartitions(order).write.parquet(folder)
    files = sorted(glob.glob(f"{folder}/part-*.parquet"))
    return files


def test_restart_neither_loses_nor_repeats(spark, small_dir, scratch):
    log_rows = tables.rating_log(spark, small_dir)
    files = _split_files(spark, log_rows, "ingested_at", 5, f"{scratch}/staged")
    source, sink, checkpoint = f"{scratch}/source", f"{scratch}/sink", f"{scratch}/checkpoint"
    os.makedirs(source)
    keys = ["movie_id"]
    for upto in (2, 2, 5):
        for f in files[:upto]:
            target = os.path.join(source, os.path.basename(f))
            if not os.path.exists(target):
                shutil.copy(f, target)
        got = jobs.run_log_aggregate(
            spark, source, sink, checkpoint, aggregates.movie_running_stats, keys, files_per_trigger=1
        )
    batches = spark.read.parquet(sink).select("batch_id").distinct().count()
    assert batches >= 5
    expected = (
        tables.usable(log_rows)
        .groupBy("movie_id")
        .agg(F.count("*").alias("n"), F.sum("rating").alias("rating_sum"), F.max("ingested_at").alias("last_ingested_at"))
    )
    diff = got.select("movie_id", "n", "last_ingested_at").exceptAll(expected.select("movie_id", "n", "last_ingested_at"))
    assert diff.count() == 0
    assert got.count() == expected.count()


def test_line_ingest_across_restarts(spark, small_dir, scratch):
    lines = tables.rating_lines(spark, small_dir)
    files = _split_files(spark, lines, "line_id", 4, f"{scratch}/staged")
    source, sink, checkpoint = f"{scratch}/source", f"{scratch}/sink", f"{scratch}/checkpoint"
    os.makedirs(source)
    for upto in (1, 3, 4, 4):
        for f in files[:upto]:
            target = os.path.join(source, os.path.basename(f))
            if not os.path.exists(target):
                shutil.copy(f, target)
        jobs.ingest_lines(spark, source, sink, checkpoint, files_per_trigger=1)
    valid = read_log(spark, f"{sink}/valid")
    quarantined = read_log(spark, f"{sink}/quarantine")
    assert valid.count() + quarantined.count() == lines.count()
    assert valid.select("line_id").distinct().count() == valid.count()
    assert_same(valid.select("line_id", "user_id", "movie_id", "rating", "rated_epoch"), small_dir,
                reference_sql("stream_rating_ingest"))


def test_old_arrivals_delivered_last_are_counted(spark, scratch):
    source = f"{scratch}/source"
    for k, day in enumerate(("2010-05-01", "2010-06-01", "2009-01-01")):
        row = f"1L user_id, 2L movie_id, 3D rating, 0L rated_epoch, timestamp '{day} 12:00:00' ingested_at"
        spark.sql(f"select {row}").coalesce(1).write.mode("append").parquet(source)
        got = jobs.run_log_aggregate(spark, source, f"{scratch}/sink", f"{scratch}/checkpoint", aggregates.late_arrivals, ["arrival_day"])
        assert got.count() == k + 1


def test_view_is_stored_again_after_enough_changes(spark, scratch):
    """100 keys, then few changes, then many: the view is always right, and the stored one saves reading old batches."""
    sink, want = f"{scratch}/sink", {}
    for batch, (first, last) in enumerate([(0, 100), (0, 10), (5, 60), (90, 101)]):
        BatchLog(sink)(spark.range(first, last).select("id", F.lit(batch).alias("value")), batch)
        want |= dict.fromkeys(range(first, last), batch)
        compact(spark, sink, ["id"])
        assert {r.id: r.value for r in latest_per_key(spark, sink, ["id"]).collect()} == want
    assert sorted(os.listdir(f"{sink}_views")) == ["upto=0", "upto=2"]
    assert not any("batch_id=0" in file or "batch_id=1" in file for file in latest_per_key(spark, sink, ["id"]).inputFiles())


def test_half_written_attempt_is_not_read(spark, scratch):
    batch = spark.range(10)
    batch.write.parquet(f"{scratch}/sink/batch_id=0/attempt=stopped")
    os.remove(f"{scratch}/sink/batch_id=0/attempt=stopped/_SUCCESS")
    for _ in range(2):
        BatchLog(f"{scratch}/sink")(batch, 0)
    assert read_log(spark, f"{scratch}/sink").count() == 10


def test_file_counts_add_up(spark, small_dir):
    counts = jobs.stream_rating_file_counts(spark, small_dir)
    lines = tables.rating_lines(spark, small_dir)
    total = counts.agg(F.sum("n_valid"), F.sum("n_quarantined"), F.count("*")).first()
    assert total[0] == jobs.stream_rating_ingest(spark, small_dir).count()
    assert total[0] + total[1] == lines.count() and total[2] == lines.select("file_name").distinct().count()
