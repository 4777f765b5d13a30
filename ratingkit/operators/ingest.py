"""Parsing raw delivered lines into typed rows.

Rating lines are meant as ``user::movie::rating::epoch_seconds`` and catalog
lines as ``movie_id::title::genres``.  Parsing is a chain of built-in string
expressions, so it runs inside whole-stage code generation; every rejected
rating line keeps a reason for the quarantine table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratingkit.functions import ascii_int64

# The ten values a rating may take: half stars from 0.5 to 5.
HALF_STARS = [0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0]
# Latest accepted rating time: 2100-01-01 00:00:00 UTC in epoch seconds.
MAX_EPOCH = 4102444800

RATING_LINE_COLUMNS = ["line_id", "user_id", "movie_id", "rating", "rated_epoch"]


def clean_line(line: Column) -> Column:
    """Drop one leading byte-order mark, then surrounding blanks, tabs and line-end characters."""
    no_bom = F.regexp_replace(line, "^\ufeff", "")
    return F.regexp_replace(no_bom, r"^[ \t\r\n]+|[ \t\r\n]+$", "")


def parse_rating_lines(lines: DataFrame) -> DataFrame:
    """Every line with its parsed fields and ``reason`` (NULL for a valid line).

    Input columns: ``line_id``, ``file_name``, ``line``.
    """
    cleaned = lines.withColumn("_clean", clean_line(F.col("line")))
    fields = F.split(F.col("_clean"), "::", -1)
    parsed = cleaned.withColumn("_f", fields).withColumns(
        {
            "_n": F.size("_f"),
            "_u": F.trim(F.get("_f", 0)),
            "_m": F.trim(F.get("_f", 1)),
            "_r": F.trim(F.get("_f", 2)),
            "_e": F.trim(F.get("_f", 3)),
        }
    )
    user = ascii_int64(F.col("_u"))
    movie = ascii_int64(F.col("_m"))
    rating = F.when(F.col("_r").rlike(r"\A[0-9]+(\.[0-9]+)?\z"), F.col("_r").try_cast("double"))
    epoch = ascii_int64(F.col("_e"))
    typed = parsed.withColumns({"user_id": user, "movie_id": movie, "rating": rating, "rated_epoch": epoch})
    reason = (
        F.when(F.col("_clean") == "", "empty line")
        .when(F.col("_n") != 4, "not four fields")
        .when(F.col("user_id").isNull(), "bad user_id")
        .when(F.col("movie_id").isNull(), "bad movie_id")
        .when(F.col("rating").isNull(), "bad rating")
        .when(~F.col("rating").isin(*HALF_STARS), "rating off scale")
        .when(F.col("rated_epoch").isNull(), "bad rated_epoch")
        .when(F.col("rated_epoch") > MAX_EPOCH, "rated_epoch out of range")
    )
    return typed.withColumn("reason", reason).select(
        "line_id", "file_name", "line", "user_id", "movie_id", "rating", "rated_epoch", "reason"
    )


def valid_ratings(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("reason").isNull()).select(*RATING_LINE_COLUMNS)


def quarantine(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("reason").isNotNull()).select("line_id", "file_name", "line", "reason")


def file_counts(parsed: DataFrame) -> DataFrame:
    """Valid and quarantined lines per delivered file."""
    return parsed.groupBy("file_name").agg(
        F.count_if(F.col("reason").isNull()).alias("n_valid"),
        F.count_if(F.col("reason").isNotNull()).alias("n_quarantined"),
    )


def parse_movie_lines(lines: DataFrame) -> DataFrame:
    """Split each catalog line at the first two ``::``; the third field keeps the rest.

    A trailing carriage return is a line ending.  Missing fields are empty
    strings; title and genres are kept exactly as written.  ``movie_id`` is
    NULL when the first field (blanks ignored) is not an ASCII digit string
    that fits 64 bits.
    """
    body = F.regexp_replace(F.col("line"), r"\r\z", "")
    parts = F.split(body, "::", 3)
    return lines.withColumn("_p", parts).select(
        "line_no",
        ascii_int64(F.trim(F.get("_p", 0))).alias("movie_id"),
        F.coalesce(F.get("_p", 1), F.lit("")).alias("title"),
        F.coalesce(F.get("_p", 2), F.lit("")).alias("genres"),
    )
