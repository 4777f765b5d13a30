"""Cross-validation of the penalty: what it stores and what it finds."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from ratingkit.operators import biases, crossval, splits
from ratingkit.plans import models


def test_nothing_stored_grows_with_the_users(spark):
    rows = spark.range(0, 6000).select(
        (F.col("id") % 1500).alias("user_id"),
        (F.col("id") % 7).alias("movie_id"),
        F.when(F.col("id") % 7 < 5, F.concat(F.lit("g"), F.col("id") % 7 % 2)).alias("genres"),
        (F.col("id") * 31 % 9 / 2 + 0.5).alias("rating"),
        (F.floor(F.col("id") / 1500) % 3).cast("int").alias("fold"),
        (F.col("id") % 1500 == 3).alias("cold"),
    ).localCheckpoint()
    stored = []

    def store(df, name):
        stored.append(df.count())
        return df

    found = {row.lam: row for row in crossval.cross_validate(rows, crossval.movie_totals(rows, 3), [2.0, 5.0], 1, store).collect()}
    assert max(stored) < 20

    every = rows.collect()
    test = [r for r in every if r.fold == 1 and not r.cold]
    train = [r for r in every if r.fold != 1 or r.cold]
    mu = sum(r.rating for r in train) / len(train)
    for lam in (2.0, 5.0):
        effects = []
        left = lambda r: r.rating - mu - sum(e.get(r[k], 0.0) for k, e in effects)
        for key in ("movie_id", "user_id", "genres"):
            own = {}
            for r in train:
                own.setdefault(r[key], []).append(left(r))
            effects.append((key, {k: sum(v) / (len(v) + lam) for k, v in own.items()}))
        assert found[lam].n == len(test)
        assert math.isclose(found[lam].rmse, math.sqrt(sum(left(r) ** 2 for r in test) / len(test)), rel_tol=1e-9)


def test_folds_read_users_where_they_lie(spark):
    """Both ways of fitting a fold agree, users and movies of a single fold included, and the way by user shuffles no ratings."""
    rows = spark.range(0, 3000).select(
        F.when(F.col("id") < 2900, F.col("id") % 300).otherwise(F.col("id")).alias("user_id"),
        F.when(F.col("id") % 97 == 0, F.lit(None)).when(F.col("id") == 5, 99).otherwise(F.col("id") * 7 % 11).alias("movie_id"),
        (F.col("id") * 31 % 9 / 2 + 0.5).alias("rating"),
        (F.col("id") * 13 % 1009 % 3).cast("int").alias("fold"),
    ).localCheckpoint()
    catalog = spark.range(0, 9).select(F.col("id").alias("movie_id"), F.when(F.col("id") > 1, F.concat(F.lit("g"), F.col("id") % 2)).alias("genres"))
    users = crossval.by_user(rows).localCheckpoint()
    totals = crossval.totals_by_user(users, 3).join(catalog, "movie_id", "left").localCheckpoint()
    base = splits.fold_cold_flags(rows).join(catalog, "movie_id", "left").localCheckpoint()
    plans = []

    def store(df, name):
        plans.append(df._jdf.queryExecution().optimizedPlan().toString())
        return df

    for fold in range(3):
        by_joins = crossval.cross_validate(base, crossval.movie_totals(base, 3), [2.0, 5.0], fold).orderBy("lam").collect()
        found = crossval.cross_validate_users(users, totals, [2.0, 5.0], fold, store).orderBy("lam").collect()
        assert [(r.lam, r.n) for r in found] == [(r.lam, r.n) for r in by_joins] and len(found) == 2
        assert all(math.isclose(a.rmse, b.rmse, rel_tol=1e-9) for a, b in zip(found, by_joins))
    assert plans and not any("Join" in plan or "FlatMapGroups" in plan for plan in plans)


def test_leaderboard_scores_the_tuned_model_from_one_fit(spark, small_dir, monkeypatch):
    fitted, penalties = models.fitted, []
    expected = biases.rmse(fitted(spark, small_dir, 6.0).model(7).predict(models.test_rows(spark, small_dir))).first().rmse
    monkeypatch.setattr(models, "best_penalty", lambda spark, folder: 6.0)
    monkeypatch.setattr(models, "fitted", lambda spark, folder, lam=models.LAM: penalties.append(lam) or fitted(spark, folder, lam))
    board = {(row.split, row.model): row.rmse for row in models.model_leaderboard(spark, small_dir).collect()}
    assert len(board) == 9 and abs(board["test", 7] - expected) < 1e-12
    assert set(penalties) == {6.0}
