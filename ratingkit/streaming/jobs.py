"""Streaming jobs over a dataset folder.

Each job streams a table of the folder through the file source, processes
everything available from its checkpoint, and returns the serving view of its
sink.  Run again with the same checkpoint, a job resumes where it stopped and
adds only new files, also in a new application.  A live source uses the same code with another trigger:
pass any streaming DataFrame to the functions of
``ratingkit.streaming.aggregates`` and write it with a ``BatchLog`` sink.
"""

from __future__ import annotations

import logging
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratingkit import workspace
from ratingkit.operators import biases, ingest
from ratingkit.plans import data, models
from ratingkit.sources import tables
from ratingkit.streaming import aggregates
from ratingkit.streaming.sinks import BatchLog, MultiBatchLog, compact, latest_per_key, read_log, run_available, table_stream

log = logging.getLogger("ratingkit.streaming")


def _paths(spark: SparkSession, name: str, source: str) -> tuple[str, str]:
    base = workspace.state_path(spark, f"stream_{name}", {"source": source})
    return f"{base}/sink", f"{base}/checkpoint"


def ingest_lines(spark: SparkSession, source: str, sink: str, checkpoint: str, files_per_trigger: int | None = None) -> None:
    """Parse streamed rating lines into ``{sink}/valid`` and ``{sink}/quarantine`` batch logs."""
    parsed = aggregates.parsed_lines(table_stream(spark, source, files_per_trigger))
    writer = MultiBatchLog(
        {
            "valid": (f"{sink}/valid", ingest.valid_ratings),
            "quarantine": (f"{sink}/quarantine", ingest.quarantine),
        }
    )
    run_available(parsed, writer, checkpoint, mode="append")


def aggregate_to_end(spark: SparkSession, stream: DataFrame, sink: str, checkpoint: str) -> None:
    run_available(stream, BatchLog(sink), checkpoint, mode="update")


def stream_rating_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Valid typed rows of the streamed rating lines; invalid lines go to the quarantine log."""
    source = tables.table_location(folder, tables.RATING_LINES)
    sink, checkpoint = _paths(spark, "rating_ingest", source)
    ingest_lines(spark, source, sink, checkpoint)
    quarantined = read_log(spark, f"{sink}/quarantine")
    log.warning("%d lines quarantined", quarantined.count())
    return read_log(spark, f"{sink}/valid").select(*ingest.RATING_LINE_COLUMNS)


def run_log_aggregate(
    spark: SparkSession,
    source: str,
    sink: str,
    checkpoint: str,
    build,
    keys: list[str],
    files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream the log files under ``source`` through ``build`` into ``sink``; return the serving view."""
    aggregate_to_end(spark, build(table_stream(spark, source, files_per_trigger)), sink, checkpoint)
    compact(spark, sink, keys)
    return latest_per_key(spark, sink, keys)


def _log_job(spark: SparkSession, folder: str, name: str, build, keys: list[str]) -> DataFrame:
    source = tables.table_location(folder, tables.RATING_LOG)
    sink, checkpoint = _paths(spark, name, source)
    return run_log_aggregate(spark, source, sink, checkpoint, build, keys)


def stream_current_ratings(spark: SparkSession, folder: str) -> DataFrame:
    return _log_job(spark, folder, "current_ratings", aggregates.current_ratings, ["user_id", "movie_id"])


def stream_hourly_counts(spark: SparkSession, folder: str) -> DataFrame:
    counts = _log_job(spark, folder, "hourly_counts", aggregates.hourly_counts, ["hour"])
    hours = spark.range(24).select(F.col("id").cast("int").alias("hour"))
    return hours.join(counts, "hour", "left").select("hour", F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n"))


def stream_daily_counts(spark: SparkSession, folder: str) -> DataFrame:
    days = _log_job(spark, folder, "daily_counts", aggregates.daily_counts, ["day"])
    return days.select("day", "n", (F.col("rating_sum") / F.col("n")).alias("avg_rating"))


def stream_movie_running_stats(spark: SparkSession, folder: str) -> DataFrame:
    stats = _log_job(spark, folder, "movie_running_stats", aggregates.movie_running_stats, ["movie_id"])
    return stats.select("movie_id", "n", (F.col("rating_sum") / F.col("n")).alias("avg_rating"), "last_ingested_at")


def stream_late_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    return _log_job(spark, folder, "late_arrivals", aggregates.late_arrivals, ["arrival_day"])


def stream_rating_file_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Valid and quarantined lines per delivered file, kept while the lines stream in."""
    source = tables.table_location(folder, tables.RATING_LINES)
    sink, checkpoint = _paths(spark, "rating_file_counts", source)
    return run_log_aggregate(spark, source, sink, checkpoint, aggregates.file_counts, ["file_name"])


def kept_model(spark: SparkSession, folder: str, path: str) -> biases.BiasModel:
    """The regularized model of the current ratings on the scale, fitted once and kept at ``path`` from then on."""
    done = workspace.committed(spark, path)
    if done is None:
        done = f"{path}/{uuid.uuid4().hex}"
        ratings = data.current_ratings(spark, folder).where("rating between 0.5 and 5")
        rows = workspace.store(biases.with_model_keys(ratings, tables.movies(spark, folder)), "scoring_ratings")
        biases.fit_biases(rows, lam=models.LAM, store=workspace.store).effect_rows().write.parquet(done)
    return biases.from_effect_rows(spark.read.parquet(done))


def score_lines(
    spark: SparkSession, source: str, model: biases.BiasModel, movies: DataFrame, sink: str, checkpoint: str, files_per_trigger: int | None = None
) -> DataFrame:
    """Score the streamed rating lines under ``source`` with a fixed model; return its errors per delivered file."""
    build = lambda stream: aggregates.scored_files(stream, model, movies)
    files = run_log_aggregate(spark, source, sink, checkpoint, build, ["file_name"], files_per_trigger)
    mean = lambda total: F.col(total) / F.col("n")
    return files.select(
        "file_name", "n", "n_new_user", "n_new_movie",
        mean("error").alias("mean_error"), F.sqrt(mean("squares")).alias("rmse"), F.sqrt(mean("squares_mean")).alias("rmse_mean"),
    )


def stream_score_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Errors of the fitted model on newly delivered ratings, per file: they show when a refit is due.

    The model is kept beside the stream's checkpoint, so a restart goes on with the same one.
    """
    source = tables.table_location(folder, tables.RATING_LINES)
    sink, checkpoint = _paths(spark, "score_ratings", source)
    model = kept_model(spark, folder, f"{checkpoint.removesuffix('/checkpoint')}/model")
    return score_lines(spark, source, model, tables.movies(spark, folder), sink, checkpoint)
