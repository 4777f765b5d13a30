"""Exploration jobs: profiles, calendar summaries, cohorts, activity histograms and trends."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratingkit import workspace
from ratingkit.operators import explore, genres
from ratingkit.sources import tables


def profile_columns(spark: SparkSession, folder: str) -> DataFrame:
    return explore.profile_columns(tables.rating_log(spark, folder))


def cardinality(spark: SparkSession, folder: str) -> DataFrame:
    return explore.cardinality(tables.usable_ratings(spark, folder))


def yearly_spread(spark: SparkSession, folder: str) -> DataFrame:
    return explore.yearly_spread(tables.usable_ratings(spark, folder))


def rating_distribution_by_year(spark: SparkSession, folder: str) -> DataFrame:
    return explore.rating_distribution_by_year(tables.usable_ratings(spark, folder))


def yearly_average(spark: SparkSession, folder: str) -> DataFrame:
    return explore.yearly_average(tables.usable_ratings(spark, folder))


def release_year_counts(spark: SparkSession, folder: str) -> DataFrame:
    return explore.release_year_counts(tables.usable_ratings(spark, folder), tables.movies(spark, folder))


def cohort_summary(spark: SparkSession, folder: str) -> DataFrame:
    return explore.cohort_summary(tables.usable_ratings(spark, folder), tables.movies(spark, folder), 1995)


def cohort_top_movies(spark: SparkSession, folder: str) -> DataFrame:
    return explore.cohort_top_movies(tables.usable_ratings(spark, folder), tables.movies(spark, folder), 1995, 5)


def movie_stats(spark: SparkSession, folder: str) -> DataFrame:
    return explore.entity_stats(tables.usable_ratings(spark, folder), "movie_id")


def user_stats(spark: SparkSession, folder: str) -> DataFrame:
    return explore.entity_stats(tables.usable_ratings(spark, folder), "user_id")


def hourly_average(spark: SparkSession, folder: str) -> DataFrame:
    return explore.hourly_average(tables.usable_ratings(spark, folder))


def hourly_counts(spark: SparkSession, folder: str) -> DataFrame:
    return explore.hourly_counts(tables.usable_ratings(spark, folder))


def weekly_average(spark: SparkSession, folder: str) -> DataFrame:
    return explore.weekly_average(tables.usable_ratings(spark, folder))


def movie_activity_histogram(spark: SparkSession, folder: str) -> DataFrame:
    return explore.activity_histogram(tables.usable_ratings(spark, folder), "movie_id", 30)


def user_activity_histogram(spark: SparkSession, folder: str) -> DataFrame:
    return explore.activity_histogram(tables.usable_ratings(spark, folder), "user_id", 30)


def smooth_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Trend of mean rating against the number of ratings per movie."""
    per_movie = tables.usable_ratings(spark, folder).groupBy("movie_id").agg(
        F.count(F.lit(1)).alias("x"), F.avg("rating").alias("y")
    )
    return explore.smooth_trend(per_movie, span=0.75, n_points=80)


def chart_trends(spark: SparkSession, folder: str) -> DataFrame:
    """Trend curves of mean rating by user activity, by hour, by week, and by activity of the movies titled 1995."""
    movies = tables.movies(spark, folder).where(F.col("title").contains("1995")).select("movie_id").distinct()
    charts = {
        "users": user_stats(spark, folder).select(F.col("n").alias("x"), F.col("avg_rating").alias("y")),
        "hours": hourly_average(spark, folder).select(F.col("hour").alias("x"), F.col("avg_rating").alias("y")),
        "weeks": weekly_average(spark, folder).select(F.col("week").alias("x"), F.col("avg_rating").alias("y")),
        "movies_1995": movie_stats(spark, folder).join(movies, "movie_id", "left_semi").select(F.col("n").alias("x"), F.col("avg_rating").alias("y")),
    }
    curves = [explore.smooth_trend(points, span=0.75, n_points=80).select(F.lit(chart).alias("chart"), "*") for chart, points in charts.items()]
    return reduce(DataFrame.unionByName, curves)


def enrich_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """The wide rating table, written to the workspace and read back."""
    log = tables.rating_log(spark, folder)
    cat = tables.movies(spark, folder)
    return workspace.materialize(
        spark, "enriched_ratings", {"folder": folder}, lambda: explore.enrich(log, cat)
    )


def genre_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Ratings and mean rating per single genre, over the usable ratings of the catalog's movies."""
    return genres.genre_stats(tables.usable_ratings(spark, folder), tables.movies(spark, folder))
