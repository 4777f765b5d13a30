"""Headerless, space-separated ``user movie value`` text: the exchange format of factorization tools.

Writing casts each double with Java's shortest round-trip form, so a value
read back is bit-identical.  Reading validates every line and keeps the
rejected ones apart instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_INT64 = "^-?[0-9]+$"


def write_triples(rows: DataFrame, path: str, user: str, movie: str, value: str, partition_by: list[str] | None = None) -> None:
    cols = list(partition_by or [])
    lines = rows.select(
        *cols,
        F.concat_ws(" ", F.col(user).cast("string"), F.col(movie).cast("string"), F.col(value).cast("string")).alias(
            "value"
        ),
    )
    writer = lines.write
    if cols:
        writer = writer.partitionBy(*cols)
    writer.text(path)


def parse_triples(lines: DataFrame) -> DataFrame:
    """Typed (user_id, movie_id, value) for valid lines plus an ``ok`` flag; empty lines are dropped.

    A valid line has exactly three fields separated by single spaces, two
    64-bit integers and a double.
    """
    nonempty = lines.where(F.col("value") != "")
    parts = F.split(F.col("value"), " ")
    u, m, v = (F.get(parts, i) for i in range(3))
    user = F.when(u.rlike(_INT64), u.try_cast("bigint"))
    movie = F.when(m.rlike(_INT64), m.try_cast("bigint"))
    value = v.try_cast("double")
    parsed = nonempty.select(
        F.col("value").alias("line"),
        user.alias("user_id"),
        movie.alias("movie_id"),
        value.alias("value"),
        F.size(parts).alias("_n"),
    )
    ok = (F.col("_n") == 3) & F.col("user_id").isNotNull() & F.col("movie_id").isNotNull() & F.col("value").isNotNull()
    return parsed.select("line", "user_id", "movie_id", "value", ok.alias("ok"))


def read_triples(spark: SparkSession, path: str) -> DataFrame:
    return parse_triples(spark.read.text(path))
