"""Data-quality checks on the rating log, and approximate summaries for very large logs.

The repeat checks run as one chain of aggregations: rows grouped on all five
columns, then on everything but ``ingested_at``, then per user-movie pair and
per movie.  Each level sums the counters of the level below, so every check
comes out of one job and no level is read twice.  The log is shuffled once by
user-movie pair, which already places every group of the first three levels
in one partition; only the small per-pair table is shuffled again by movie.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratingkit.functions.calendar import arrival_delay_micros
from ratingkit.operators.ingest import HALF_STARS

CHECKS = [
    "rows",
    "null_rating",
    "null_rated_epoch",
    "off_scale",
    "exact_repeat",
    "redelivered",
    "rerated",
    "unknown_movie",
    "late",
]


def rating_quality_report(log: DataFrame, movies: DataFrame) -> DataFrame:
    """Rows flagged by each check; see ``CHECKS`` for the order."""
    late = arrival_delay_micros("ingested_at", "rated_epoch") > 86400 * 1_000_000
    direct = log.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("rating").isNull()).alias("null_rating"),
        F.count_if(F.col("rated_epoch").isNull()).alias("null_rated_epoch"),
        F.count_if(F.col("rating").isNotNull() & ~F.col("rating").isin(*HALF_STARS)).alias("off_scale"),
        F.count_if(F.coalesce(late, F.lit(False))).alias("late"),
    )
    four = ["user_id", "movie_id", "rating", "rated_epoch"]
    # One shuffle by pair serves the three groupings below, whose keys all contain the pair.
    by_pair = log.repartition("user_id", "movie_id")
    g5 = by_pair.groupBy(*four, "ingested_at").agg(F.count(F.lit(1)).alias("c"))
    g4 = g5.groupBy(*four).agg(
        F.sum("c").alias("total"),
        F.count(F.lit(1)).alias("k5"),
        F.min_by("c", "ingested_at").alias("at_min"),
    )
    usable = F.col("rating").isNotNull() & F.col("rated_epoch").isNotNull()
    pairs = g4.groupBy("user_id", "movie_id").agg(
        F.sum(F.col("total") - F.col("k5")).alias("exact"),
        F.sum(F.col("total") - F.col("at_min")).alias("redeliv"),
        F.sum("total").alias("total"),
        F.count_if(usable).alias("uk"),
        F.sum(F.when(usable, F.col("total")).otherwise(0)).alias("ut"),
    )
    per_movie = pairs.groupBy("movie_id").agg(
        F.sum("exact").alias("exact"),
        F.sum("redeliv").alias("redeliv"),
        F.sum(F.when(F.col("uk") > 1, F.col("ut")).otherwise(0)).alias("rerated"),
        F.sum("total").alias("total"),
    )
    known = movies.select("movie_id").distinct().withColumn("_known", F.lit(True))
    tallies = per_movie.join(known, "movie_id", "left").agg(
        F.sum("exact").alias("exact_repeat"),
        F.sum("redeliv").alias("redelivered"),
        F.sum("rerated").alias("rerated"),
        F.sum(F.when(F.col("_known").isNull(), F.col("total")).otherwise(0)).alias("unknown_movie"),
    )
    return _stack(direct).unionByName(_stack(tallies))


def _stack(one_row: DataFrame) -> DataFrame:
    """A one-row table of counts as (check, n) rows, in the order of ``CHECKS``."""
    names = [c for c in CHECKS if c in one_row.columns]
    stacked = F.explode(
        F.array(*[F.struct(F.lit(c).alias("check"), F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias("n")) for c in names])
    ).alias("s")
    return one_row.select(stacked).select("s.check", "s.n")


def failing_checks(report: DataFrame) -> list[str]:
    """Names of the checks other than 'rows' that flag at least one row."""
    return [r["check"] for r in report.where((F.col("check") != "rows") & (F.col("n") > 0)).collect()]


def approx_cardinality(rows: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimates of distinct users, movies and user-movie pairs."""
    return rows.agg(
        F.approx_count_distinct("user_id", rsd).alias("n_users"),
        F.approx_count_distinct("movie_id", rsd).alias("n_movies"),
        F.approx_count_distinct(F.struct("user_id", "movie_id"), rsd).alias("n_pairs"),
    )


def approx_rating_quantiles(rows: DataFrame, probs=(0.25, 0.5, 0.75), accuracy: int = 10000) -> DataFrame:
    """Greenwald-Khanna quantiles of the rating; rank error at most n / accuracy."""
    q = rows.agg(F.percentile_approx("rating", list(probs), accuracy).alias("q"))
    return q.select(
        F.explode(F.arrays_zip(F.array(*[F.lit(float(p)) for p in probs]).alias("p"), F.col("q").alias("value"))).alias("z")
    ).select(F.col("z.p").alias("p"), F.col("z.value").alias("value"))


def approx_activity_quantiles(
    rows: DataFrame, probs=(0.5, 0.9, 0.99), accuracy: int = 10000
) -> DataFrame:
    """Approximate percentiles of ratings per movie and per user, plus the exact maximum (p = 1)."""
    parts = []
    for entity, key in (("movie", "movie_id"), ("user", "user_id")):
        counts = rows.groupBy(key).agg(F.count(F.lit(1)).alias("c"))
        q = counts.agg(F.percentile_approx("c", list(probs), accuracy).alias("q"), F.max("c").alias("top"))
        values = F.concat(F.col("q"), F.array("top"))
        ps = F.array(*[F.lit(float(p)) for p in (*probs, 1.0)])
        parts.append(
            q.select(F.explode(F.arrays_zip(ps.alias("p"), values.alias("value"))).alias("z")).select(
                F.lit(entity).alias("entity"), F.col("z.p").alias("p"), F.col("z.value").cast("bigint").alias("value")
            )
        )
    return parts[0].unionByName(parts[1])
