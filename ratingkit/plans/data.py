"""Ingest, catalog and data-quality jobs.

The raw deliveries are parsed with the same rules in batch and in streaming
form.  Outputs that replace an earlier table (the catalog, the merged current
ratings) are written as new versions, so a stopped job never leaves a half
table and a rerun with the same input gives the same rows.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratingkit import workspace
from ratingkit.operators import catalog, history, ingest, quality
from ratingkit.sources import tables, versioned

log = logging.getLogger("ratingkit.data")


def parsed_rating_lines(spark: SparkSession, folder: str) -> DataFrame:
    lines = tables.rating_lines(spark, folder)
    return workspace.materialize(
        spark, "parsed_rating_lines", {"folder": folder}, lambda: ingest.parse_rating_lines(lines)
    )


def ingest_rating_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Typed ratings of the valid lines; the quarantine and per-file counts are written beside them."""
    parsed = parsed_rating_lines(spark, folder)
    workspace.materialize(spark, "rating_line_quarantine", {"folder": folder}, lambda: ingest.quarantine(parsed))
    counts = workspace.materialize(
        spark, "rating_line_file_counts", {"folder": folder}, lambda: ingest.file_counts(parsed)
    )
    total = counts.agg(F.count("*").alias("files"), F.sum("n_valid").alias("valid"), F.sum("n_quarantined").alias("bad")).first()
    log.warning("%d files: %s valid lines, %s quarantined", total["files"], total["valid"], total["bad"])
    return workspace.materialize(spark, "rating_line_valid", {"folder": folder}, lambda: ingest.valid_ratings(parsed))


def ingest_movie_lines(spark: SparkSession, folder: str) -> DataFrame:
    lines = tables.movie_lines(spark, folder)
    parsed = workspace.materialize(spark, "parsed_movie_lines", {"folder": folder}, lambda: ingest.parse_movie_lines(lines))
    log.warning("catalog update: %d lines without a valid movie id", parsed.where("movie_id IS NULL").count())
    return parsed


def upsert_movie_catalog(spark: SparkSession, folder: str, catalog_path: str | None = None) -> DataFrame:
    """Merge the catalog update into the catalog and write it as the catalog's next version.

    The merge starts from the delivered catalog as it is now, with the updates
    that earlier runs took in (kept in the versions at ``catalog_path``); running
    it again adds a version with the same rows.
    """
    path = catalog_path or workspace.state_path(spark, "movie_catalog", {"folder": folder})
    current = versioned.read_current(spark, path)
    base = tables.movies(spark, folder)
    if current is not None:
        base = catalog.with_earlier_updates(base, current)
    merged = catalog.upsert_movie_catalog(base, ingest_movie_lines(spark, folder))
    version = versioned.write_version(merged, path)
    return spark.read.parquet(f"{path}/v={version:08d}")


def current_ratings(spark: SparkSession, folder: str) -> DataFrame:
    rows = tables.usable_ratings(spark, folder)
    return workspace.materialize(spark, "current_ratings", {"folder": folder}, lambda: catalog.current_ratings(rows))


def merge_rating_drop(spark: SparkSession, folder: str, target_path: str | None = None) -> DataFrame:
    """Upsert the valid delivered lines into the log's ratings and write the result as a new version."""
    merged = catalog.merge_rating_drop(tables.usable_ratings(spark, folder), ingest_rating_lines(spark, folder))
    path = target_path or workspace.state_path(spark, "merged_ratings", {"folder": folder})
    version = versioned.write_version(merged, path)
    return spark.read.parquet(f"{path}/v={version:08d}")


def rating_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Rows breaking each data rule, written as a report; failing checks are logged as a warning."""
    log_rows = tables.rating_log(spark, folder)
    cat = tables.movies(spark, folder)
    report = workspace.materialize(
        spark, "rating_quality_report", {"folder": folder}, lambda: quality.rating_quality_report(log_rows, cat)
    )
    failing = quality.failing_checks(report)
    if failing:
        log.warning("rating log breaks rules: %s", ", ".join(failing))
    return report


def approx_cardinality(spark: SparkSession, folder: str) -> DataFrame:
    return quality.approx_cardinality(tables.usable_ratings(spark, folder))


def approx_rating_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return quality.approx_rating_quantiles(tables.usable_ratings(spark, folder))


def approx_movie_activity_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return quality.approx_activity_quantiles(tables.usable_ratings(spark, folder))


def prior_rating_features(spark: SparkSession, folder: str) -> DataFrame:
    """A training table without hindsight: each rating with what was known of its user, movie and genres before it.

    A redelivered rating counts once; a re-rating is an event of its own.
    """
    columns = ["user_id", "movie_id", "rating", "rated_epoch"]

    def build() -> DataFrame:
        events = tables.usable_ratings(spark, folder).where("rating between 0.5 and 5").select(*columns).distinct()
        events = events.join(tables.movies(spark, folder).select("movie_id", "genres"), "movie_id", "left").select(*columns, "genres")
        keys = {"user": "user_id", "movie": "movie_id", "genres": "genres"}
        return history.prior_features(events, keys, workspace.store)

    return workspace.materialize(spark, "prior_rating_features", {"folder": folder}, build)
