"""Exploratory summaries of a rating table.

Each function takes rating rows (usually the usable rows of the log) and
returns the table behind one chart of the analysis.  Aggregations are plain
``groupBy``s, so Spark combines partial results map-side and a hot movie or a
bulk account never lands whole in one task.  Where a title is needed the rows
are first reduced to one count per movie and only then matched against the
catalog.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ratingkit.functions import (
    epoch_to_timestamp_ntz,
    utc_hour,
    utc_week_of_year,
    utc_year,
)


def enrich(log: DataFrame, movies: DataFrame) -> DataFrame:
    """Every log row with its UTC time, title and genres (NULL when the movie is unknown)."""
    catalog = movies.select("movie_id", "title", "genres")
    return log.join(catalog, "movie_id", "left").select(
        "user_id",
        "movie_id",
        "rating",
        "rated_epoch",
        epoch_to_timestamp_ntz("rated_epoch").alias("rated_at"),
        "ingested_at",
        "title",
        "genres",
    )


def profile_columns(df: DataFrame) -> DataFrame:
    """Type, row count and missing count of every column; NaN counts as missing in floating columns."""
    fields = df.schema.fields
    aggs = [F.count(F.lit(1)).alias("__rows")]
    for i, f in enumerate(fields):
        missing = F.col(f.name).isNull()
        if isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            missing = missing | F.isnan(f.name)
        aggs.append(F.count_if(missing).alias(f"m{i}"))
    counts = df.agg(*aggs)
    stack = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(f.name).alias("column"),
                    F.lit(f.dataType.simpleString()).alias("data_type"),
                    F.col(f"m{i}").alias("n_missing"),
                )
                for i, f in enumerate(fields)
            ]
        )
    ).alias("c")
    return counts.select(F.col("__rows").alias("n_rows"), stack).select(
        "c.column", "c.data_type", "n_rows", F.col("c.n_missing").cast("bigint").alias("n_missing")
    )


def cardinality(rows: DataFrame) -> DataFrame:
    return rows.agg(
        F.count_distinct("user_id").alias("n_users"),
        F.count_distinct("movie_id").alias("n_movies"),
        F.count(F.lit(1)).alias("n_rows"),
    )


def _with_year(rows: DataFrame) -> DataFrame:
    return rows.withColumn("year", utc_year("rated_epoch"))


def yearly_spread(rows: DataFrame) -> DataFrame:
    """Yearly mean against the overall mean, both rounded half-even to two places before subtracting."""
    overall = rows.agg(F.avg("rating")).scalar()
    by_year = _with_year(rows).groupBy("year").agg(F.avg("rating").alias("avg"), F.count(F.lit(1)).alias("n"))
    return by_year.select(
        "year",
        F.bround("avg", 2).alias("average"),
        "n",
        F.bround(overall, 2).alias("overall_average"),
    ).withColumn("spread", F.col("average") - F.col("overall_average"))


def rating_distribution_by_year(rows: DataFrame) -> DataFrame:
    return _with_year(rows).groupBy("year", "rating").agg(F.count(F.lit(1)).alias("n"))


def yearly_average(rows: DataFrame) -> DataFrame:
    overall = rows.agg(F.avg("rating")).scalar()
    by_year = _with_year(rows).groupBy("year").agg(
        F.avg("rating").alias("avg_rating"), F.count(F.lit(1)).alias("n")
    )
    return by_year.select("year", "avg_rating", "n", overall.alias("overall"))


def per_movie_totals(rows: DataFrame) -> DataFrame:
    """Count and rating sum per movie: the pre-aggregate behind every title-based report."""
    return rows.groupBy("movie_id").agg(F.count(F.lit(1)).alias("n"), F.sum("rating").alias("rating_sum"))


def _titled_totals(rows: DataFrame, movies: DataFrame) -> DataFrame:
    return per_movie_totals(rows).join(movies.select("movie_id", "title"), "movie_id", "inner")


def release_year_counts(
    rows: DataFrame, movies: DataFrame, first: int = 1980, last: int = 2009, match: str = "substring"
) -> DataFrame:
    """Ratings of movies whose title names each year; a title naming two years counts for both."""
    titled = _titled_totals(rows, movies)
    if match == "substring":
        years = F.filter(F.sequence(F.lit(first), F.lit(last)), lambda y: F.col("title").contains(y.cast("string")))
        hits = titled.select(F.explode(years).alias("year"), "n")
    elif match == "suffix":
        trailing = F.regexp_extract(F.regexp_replace("title", r"\s+$", ""), r"\((\d{4})\)$", 1)
        hits = titled.select(trailing.try_cast("int").alias("year"), "n").where(
            F.col("year").between(first, last)
        )
    else:
        raise ValueError("match must be 'substring' or 'suffix'")
    counted = hits.groupBy("year").agg(F.sum("n").alias("n"))
    years_frame = rows.sparkSession.range(first, last + 1).select(F.col("id").cast("int").alias("year"))
    return years_frame.join(counted, "year", "left").select(
        "year", F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n")
    )


def cohort_summary(rows: DataFrame, movies: DataFrame, year: int = 1995) -> DataFrame:
    """Size, mean rating and number of distinct titles of the rows whose title contains the year."""
    cohort = _titled_totals(rows, movies).where(F.col("title").contains(str(year)))
    return cohort.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("n"),
        (F.sum("rating_sum") / F.sum("n")).alias("avg_rating"),
        F.count_distinct("title").alias("n_titles"),
    )


def cohort_top_movies(rows: DataFrame, movies: DataFrame, year: int = 1995, k: int = 5) -> DataFrame:
    """The k most-rated movies of a release-year cohort; ties go to the smaller movie id."""
    cohort = _titled_totals(rows, movies).where(F.col("title").contains(str(year)))
    top = cohort.orderBy(F.desc("n"), F.asc("movie_id")).limit(k)
    order = Window.orderBy(F.desc("n"), F.asc("movie_id"))
    return top.select(
        F.row_number().over(order).alias("position"),
        "movie_id",
        "title",
        "n",
        (F.col("rating_sum") / F.col("n")).alias("avg_rating"),
    )


def entity_stats(rows: DataFrame, key: str) -> DataFrame:
    return rows.groupBy(key).agg(F.count(F.lit(1)).alias("n"), F.avg("rating").alias("avg_rating"))


def hourly_average(rows: DataFrame) -> DataFrame:
    return (
        rows.withColumn("hour", utc_hour("rated_epoch"))
        .groupBy("hour")
        .agg(F.avg("rating").alias("avg_rating"), F.count(F.lit(1)).alias("n"))
    )


def hourly_counts(rows: DataFrame) -> DataFrame:
    counted = rows.groupBy(utc_hour("rated_epoch").alias("hour")).agg(F.count(F.lit(1)).alias("n"))
    hours = rows.sparkSession.range(24).select(F.col("id").cast("int").alias("hour"))
    return hours.join(counted, "hour", "left").select("hour", F.coalesce("n", F.lit(0)).alias("n"))


def weekly_average(rows: DataFrame) -> DataFrame:
    return (
        rows.withColumn("week", utc_week_of_year("rated_epoch"))
        .groupBy("week")
        .agg(F.avg("rating").alias("avg_rating"), F.count(F.lit(1)).alias("n"))
    )


def activity_histogram(rows: DataFrame, key: str, bins: int = 30) -> DataFrame:
    """Histogram of log10(ratings per entity): bins centred on multiples of the width, closed on the right."""
    x = rows.groupBy(key).agg(F.log10(F.count(F.lit(1))).alias("x"))
    lo_hi = x.agg(F.min("x").alias("lo"), F.max("x").alias("hi"), F.count(F.lit(1)).alias("k")).first()
    spark = rows.sparkSession
    schema = "bin bigint, lo double, hi double, n bigint"
    if lo_hi is None or lo_hi["k"] == 0:
        return spark.createDataFrame([], schema)
    width = (lo_hi["hi"] - lo_hi["lo"]) / (bins - 1)
    if width == 0:
        return spark.createDataFrame([(0, lo_hi["lo"], lo_hi["lo"], lo_hi["k"])], schema)
    w = F.lit(width)
    counted = x.groupBy(F.ceil(F.col("x") / w - 0.5).cast("bigint").alias("bin")).agg(
        F.count(F.lit(1)).alias("n")
    )
    first_bin = math.ceil(lo_hi["lo"] / width - 0.5)
    last_bin = math.ceil(lo_hi["hi"] / width - 0.5)
    frame = spark.range(first_bin, last_bin + 1).select(F.col("id").alias("bin"))
    return frame.join(counted, "bin", "left").select(
        "bin",
        ((F.col("bin") - 0.5) * w).alias("lo"),
        ((F.col("bin") + 0.5) * w).alias("hi"),
        F.coalesce("n", F.lit(0)).alias("n"),
    )


def smooth_trend(points: DataFrame, span: float = 0.75, n_points: int = 80) -> DataFrame:
    """Local quadratic regression (tricube weights, nearest-neighbour bandwidth) on an even grid.

    ``points`` has columns ``x`` and ``y``.  Points sharing an x are collapsed to
    a count and a sum first, and each distinct x is expanded to the fixed grid
    by ``explode``, so the work is (distinct x) x grid rows and no join of the
    points with themselves is needed.
    """
    spark = points.sparkSession
    stats = points.agg(F.min("x").alias("lo"), F.max("x").alias("hi"), F.count(F.lit(1)).alias("k")).first()
    if stats is None or stats["k"] == 0:
        return spark.createDataFrame([], "position int, x double, fitted double")
    m = math.floor(span * stats["k"])
    lo, hi = float(stats["lo"]), float(stats["hi"])
    collapsed = points.groupBy(F.col("x").cast("double").alias("x")).agg(
        F.count(F.lit(1)).alias("c"), F.sum("y").alias("sy")
    )
    grid_x = F.lit(lo) + F.col("gi") * F.lit(hi - lo) / F.lit(n_points - 1)
    expanded = collapsed.select(
        F.explode(F.sequence(F.lit(0), F.lit(n_points - 1))).alias("gi"), "x", "c", "sy"
    ).withColumn("g", grid_x)
    expanded = expanded.withColumn("dist", F.abs(F.col("x") - F.col("g")))
    if m >= 1:
        nearest = Window.partitionBy("gi").orderBy("dist").rowsBetween(Window.unboundedPreceding, 0)
        bandwidth = (
            expanded.withColumn("cum", F.sum("c").over(nearest))
            .where(F.col("cum") >= m)
            .groupBy("gi")
            .agg(F.greatest(F.min("dist"), F.lit(1e-12)).alias("h"))
        )
    else:
        bandwidth = spark.range(n_points).select(F.col("id").cast("int").alias("gi"), F.lit(1e-12).alias("h"))
    d = (F.col("x") - F.col("g")) / F.col("h")
    w = F.when(F.abs(d) < 1, F.pow(1 - F.pow(F.abs(d), 3), 3)).otherwise(F.lit(0.0))
    weighted = expanded.join(F.broadcast(bandwidth), "gi").select("gi", "g", d.alias("d"), w.alias("w"), "c", "sy")
    moments = weighted.groupBy("gi", "g").agg(
        *[F.sum(F.col("w") * F.pow("d", k) * F.col("c")).alias(f"s{k}") for k in range(5)],
        *[F.sum(F.col("w") * F.pow("d", k) * F.col("sy")).alias(f"t{k}") for k in range(3)],
    )
    s0, s1, s2, s3, s4 = (F.col(f"s{k}") for k in range(5))
    t0, t1, t2 = (F.col(f"t{k}") for k in range(3))
    det = s0 * (s2 * s4 - s3 * s3) - s1 * (s1 * s4 - s3 * s2) + s2 * (s1 * s3 - s2 * s2)
    det0 = t0 * (s2 * s4 - s3 * s3) - s1 * (t1 * s4 - s3 * t2) + s2 * (t1 * s3 - s2 * t2)
    singular = F.abs(det) <= F.lit(1e-12) * F.pow(s0, 3)
    fitted = F.when(singular, F.try_divide(t0, s0)).otherwise(det0 / det)
    return moments.select((F.col("gi") + 1).cast("int").alias("position"), F.col("g").alias("x"), fitted.alias("fitted"))
