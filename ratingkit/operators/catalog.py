"""Keeping the catalog and the current ratings up to date.

Each reduction is an aggregate of a struct that orders the candidates, so the
winner of a key is found with partial aggregation: a movie rated by millions
of users or a bulk account never needs its rows in one task.  The reductions
are idempotent, so a repeated or resumed merge gives the same table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def current_ratings(rows: DataFrame) -> DataFrame:
    """One row per (user, movie): the rating with the greatest rated_epoch, then ingested_at, then rating."""
    return rows.groupBy("user_id", "movie_id").agg(
        F.max(F.struct("rated_epoch", "ingested_at", "rating")).alias("w"),
        F.count(F.lit(1)).alias("n_rows"),
    ).select("user_id", "movie_id", "w.rating", "w.rated_epoch", "w.ingested_at", "n_rows")


def merge_rating_drop(log_rows: DataFrame, drop_rows: DataFrame) -> DataFrame:
    """Upsert a delivered drop into the log's ratings; latest rated_epoch wins, a tie goes to the drop."""
    cands = log_rows.select("user_id", "movie_id", "rating", "rated_epoch", F.lit(0).alias("_o")).unionByName(
        drop_rows.select("user_id", "movie_id", "rating", "rated_epoch", F.lit(1).alias("_o"))
    )
    merged = cands.groupBy("user_id", "movie_id").agg(F.max(F.struct("rated_epoch", "_o", "rating")).alias("w"))
    return merged.select(
        "user_id",
        "movie_id",
        "w.rating",
        "w.rated_epoch",
        F.when(F.col("w._o") == 1, "drop").otherwise("log").alias("origin"),
    )


def with_earlier_updates(movies: DataFrame, merged: DataFrame) -> DataFrame:
    """The delivered catalog with the entries that an earlier merge took from updates."""
    columns = ["movie_id", "title", "genres", "source"]
    updates = merged.where("source = 'update'").select(columns)
    delivered = movies.withColumn("source", F.lit("catalog")).select(columns)
    return delivered.join(updates.select("movie_id"), "movie_id", "left_anti").unionByName(updates)


def upsert_movie_catalog(movies: DataFrame, update: DataFrame) -> DataFrame:
    """Replace corrected entries and add new movies; the update line with the largest line_no wins.

    ``movies`` may say in ``source`` which entries came from earlier updates.
    """
    source = F.col("source") if "source" in movies.columns else F.lit("catalog")
    latest = (
        update.where(F.col("movie_id").isNotNull())
        .groupBy("movie_id")
        .agg(F.max_by(F.struct("title", "genres"), "line_no").alias("u"))
    )
    base = movies.select("movie_id", F.col("title").alias("_t"), F.col("genres").alias("_g"), source.alias("_s"))
    joined = base.join(latest, "movie_id", "full")
    from_update = F.col("u").isNotNull()
    return joined.select(
        "movie_id",
        F.when(from_update, F.col("u.title")).otherwise(F.col("_t")).alias("title"),
        F.when(from_update, F.col("u.genres")).otherwise(F.col("_g")).alias("genres"),
        F.when(from_update, "update").otherwise(F.col("_s")).alias("source"),
    )
