"""Splits: which rows are held, and that telling so leaves the rows where they are."""

from __future__ import annotations

import hashlib
import math

from pyspark.sql import functions as F

from ratingkit import workspace
from ratingkit.operators import biases, splits


def test_only_rows_near_the_limit_are_moved_and_the_right_ones_are_held(spark):
    rows = spark.range(0, 4000, numPartitions=4).select(
        (F.col("id") - F.col("id") % 2).alias("user_id"),
        F.lit(7).alias("movie_id"),
        F.lit(3.0).alias("rating"),
        F.col("id").alias("rated_epoch"),
        F.lit(0).cast("timestamp").alias("ingested_at"),
    )
    found = splits.stratified_flag(rows, 0.1, 1, "holdout").withColumn("part", F.spark_partition_id()).collect()
    key = lambda row: (hashlib.md5(f"holdout:1:{row.user_id}:7".encode()).hexdigest(), row.rated_epoch)
    ranked = sorted(found, key=key)
    assert [row.held for row in ranked] == [place < math.ceil(0.1 * 4000) for place in range(4000)]
    assert sum(row.part == row.rated_epoch // 1000 for row in found) > 3900


def test_copies_of_one_rating_across_the_limit_are_held_in_part(spark):
    rows = spark.range(0, 25).select(F.lit(1).alias("user_id"), F.lit(2).alias("movie_id"), F.lit(3.0).alias("rating"), F.lit(4).alias("rated_epoch"), F.lit(0).cast("timestamp").alias("ingested_at"))
    flagged = splits.stratified_flag(rows, 0.1, 1, "holdout")
    assert flagged.where("held").count() == 3 and flagged.count() == 25
    assert splits.stratified_flag(rows.limit(0), 0.1, 1, "holdout").count() == 0


def test_every_row_of_a_split_is_written_once(spark):
    rows = spark.range(0, 3000).select(
        (F.col("id") % 90).alias("user_id"), (F.col("id") % 7).alias("movie_id"), (F.col("id") % 5 + 1.0).alias("rating"), F.col("id").alias("rated_epoch"), F.lit(0).cast("timestamp").alias("ingested_at")
    )
    for split in (splits.holdout_split, splits.train_test_split):
        stored = []
        kept, held = split(rows, store=lambda df, name: stored.append(df) or df)
        assert [df.count() for df in stored] == [kept.count()] and kept.count() + held.count() == 3000
        assert kept.select(rows.columns).union(held.select(rows.columns)).distinct().count() == 3000


def test_genres_and_time_effects_of_one_pass_are_means_of_what_is_left(spark):
    rows = spark.range(0, 600).select(
        (F.col("id") % 5 + 0.5).alias("rating"), (F.col("id") % 11).alias("movie_id"), (F.col("id") % 17).alias("user_id"),
        F.when(F.col("id") % 11 > 2, F.concat(F.lit("Drama"), F.col("id") % 11 % 3)).alias("genres"),
        (F.col("id") % 23).cast("int").alias("hour"), (F.col("id") % 13).cast("int").alias("week"), (F.col("id") % 4).cast("int").alias("year"),
    )
    chain = biases.fit_chain(rows, ("movie", "user", "genres"), [0.0, 2.0], 3.0)
    before = {k: chain[k] for k in ("movie", "user")}
    genres, time = biases.fit_genres_and_time(rows, 3.0, before, [0.0, 2.0], ("hour", "week", "year"))
    values = lambda table, key: {row[key]: [row.n, *(round(b, 9) for b in row.b)] for row in table.collect()}
    assert values(genres, "genres") == values(chain["genres"], "genres") and None in values(genres, "genres")
    for key, table in time.items():
        assert values(table, key) == values(biases.fit_chain(rows, ("movie", "user", "genres", key), [0.0], 3.0)[key], key)


def test_folded_rows_are_not_shuffled_by_movie(spark):
    rows = spark.range(0, 600).select((F.col("id") % 90).alias("user_id"), (F.col("id") % 13).alias("movie_id"), (F.col("id") % 5).cast("int").alias("fold"))
    flagged = splits.fold_cold_flags(rows.localCheckpoint(), workspace.store)
    assert "hashpartitioning(movie_id" not in flagged._jdf.queryExecution().executedPlan().toString()
    folds = {}
    for row in (every := flagged.collect()):
        for key in (("user", row.user_id), ("movie", row.movie_id)):
            folds.setdefault(key, set()).add(row.fold)
    assert len(every) == 600 and all(r.cold == (1 in (len(folds["user", r.user_id]), len(folds["movie", r.movie_id]))) for r in every)
