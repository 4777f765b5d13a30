"""The rating tables as DataFrames.

A dataset folder holds one Parquet table per name: ``rating_log``,
``rating_lines``, ``movies`` and ``movie_lines``.  Reads are lazy, so the
filters and projections of each job reach the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

RATING_LOG = "rating_log"
RATING_LINES = "rating_lines"
MOVIES = "movies"
MOVIE_LINES = "movie_lines"

RATING_COLUMNS = ["user_id", "movie_id", "rating", "rated_epoch", "ingested_at"]


def table_location(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_location(folder, name))


def rating_log(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, RATING_LOG)


def movies(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, MOVIES)


def rating_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, RATING_LINES)


def movie_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, MOVIE_LINES)


def usable(log: DataFrame) -> DataFrame:
    """Rows that carry both a rating and a rating time; repeats are kept."""
    return log.where(F.col("rating").isNotNull() & F.col("rated_epoch").isNotNull())


def usable_ratings(spark: SparkSession, folder: str) -> DataFrame:
    return usable(rating_log(spark, folder))
