"""Streaming aggregations of the rating log and the delivered rating lines.

Each function turns a streaming DataFrame into another one; they work on any
source (files, a message queue) with the rating log's or the rating lines'
columns.  Keys whose totals must stay exact however late a row arrives (pairs,
days, movies, hours, files) keep their state; none has a watermark, because a
file of old rows may be delivered last.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratingkit.functions import utc_date, utc_hour
from ratingkit.functions.calendar import arrival_delay_micros
from ratingkit.operators import biases, ingest


def usable(stream: DataFrame) -> DataFrame:
    return stream.where(F.col("rating").isNotNull() & F.col("rated_epoch").isNotNull())


def parsed_lines(stream: DataFrame) -> DataFrame:
    """Rating lines with parsed fields and a reason for every invalid line (stateless)."""
    return ingest.parse_rating_lines(stream)


def current_ratings(stream: DataFrame) -> DataFrame:
    """Per (user, movie): the usable row with the greatest rated_epoch, then ingested_at, then rating."""
    agg = usable(stream).groupBy("user_id", "movie_id").agg(
        F.max(F.struct("rated_epoch", "ingested_at", "rating")).alias("w"),
        F.count(F.lit(1)).alias("n_rows"),
    )
    return agg.select("user_id", "movie_id", "w.rating", "w.rated_epoch", "w.ingested_at", "n_rows")


def hourly_counts(stream: DataFrame) -> DataFrame:
    return usable(stream).groupBy(utc_hour("rated_epoch").alias("hour")).agg(F.count(F.lit(1)).alias("n"))


def daily_counts(stream: DataFrame) -> DataFrame:
    return usable(stream).groupBy(utc_date("rated_epoch").alias("day")).agg(
        F.count(F.lit(1)).alias("n"), F.sum("rating").alias("rating_sum")
    )


def movie_running_stats(stream: DataFrame) -> DataFrame:
    return usable(stream).groupBy("movie_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("rating").alias("rating_sum"),
        F.max("ingested_at").alias("last_ingested_at"),
    )


def late_arrivals(stream: DataFrame) -> DataFrame:
    rows = stream.where(F.col("rated_epoch").isNotNull())
    delay_us = arrival_delay_micros("ingested_at", "rated_epoch")
    agg = rows.groupBy(F.window("ingested_at", "1 day").alias("w")).agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(delay_us > 86400 * 1_000_000).alias("n_late"),
        F.max(delay_us).alias("max_delay_us"),
    )
    day = F.date_add(F.lit("1970-01-01").cast("date"), F.floor(F.unix_micros("w.start") / 86_400_000_000).cast("int"))
    return agg.select(
        day.alias("arrival_day"),
        "n",
        "n_late",
        F.floor(F.col("max_delay_us") / 1_000_000).cast("bigint").alias("max_delay_seconds"),
    )


def file_counts(stream: DataFrame) -> DataFrame:
    """Valid and quarantined lines of every delivered file so far."""
    return ingest.file_counts(parsed_lines(stream))


def scored_files(stream: DataFrame, model: biases.BiasModel, movies: DataFrame) -> DataFrame:
    """Per delivered file: sums from which the model's error on its valid lines follows, and lines with unknown ids."""
    valid = parsed_lines(stream).where("reason is null").join(movies.select("movie_id", "genres"), "movie_id", "left")
    rows = biases.attach_effects(valid, model.tables)
    guess = F.lit(model.mu)
    for effect in model.tables:
        guess = guess + F.coalesce(model.bias(effect), F.lit(0.0))
    error, from_mean = F.col("rating") - guess, F.col("rating") - model.mu
    return rows.groupBy("file_name").agg(
        F.count("*").alias("n"),
        F.count_if(model.bias("user").isNull()).alias("n_new_user"),
        F.count_if(model.bias("movie").isNull()).alias("n_new_movie"),
        F.sum(error).alias("error"),
        F.sum(error * error).alias("squares"),
        F.sum(from_mean * from_mean).alias("squares_mean"),
    )
