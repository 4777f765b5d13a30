"""Factorization jobs: exact round trips, the hybrid's bookkeeping and the factor model's shape."""

from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from ratingkit.plans import data, factors, models
from ratingkit.sources import tables, triples


def test_triples_read_back_exactly(spark, small_dir):
    written = Counter(tuple(r) for r in factors.residual_triples(spark, small_dir).collect())
    read = Counter(tuple(r) for r in factors.read_triples(spark, small_dir).collect())
    assert written == read


def test_triple_parser_rejects_malformed_lines(spark):
    # Made-up lines: good ones, a tab, four fields, a non-number, an empty line.
    lines = spark.createDataFrame(
        [("1 2 0.5",), ("3 4 -1.25E-3",), ("5\t6 1.0",), ("7 8 9 10",), ("x 8 1.0",), ("",), ("9 10 abc",)], "value string"
    )
    rows = triples.parse_triples(lines).collect()
    assert len(rows) == 6
    good = sorted((r["user_id"], r["movie_id"], r["value"]) for r in rows if r["ok"])
    assert good == [(1, 2, 0.5), (3, 4, -1.25e-3)]


def test_prediction_file_roundtrip_is_exact(spark, small_dir):
    hybrid = factors.hybrid_rows(spark, small_dir)
    back = factors.prediction_file_roundtrip(spark, small_dir)
    assert back.count() == hybrid.count()
    key = factors.IDENTITY
    expected = Counter(tuple(r) for r in hybrid.select(*key, "prediction").collect())
    got = Counter(tuple(r) for r in back.select(*key, "prediction").collect())
    assert got == expected
    occ = back.groupBy(*key).agg(F.count("*").alias("c"), F.max("occurrence").alias("m"), F.min("occurrence").alias("lo"))
    assert occ.where((F.col("c") != F.col("m")) | (F.col("lo") != 1)).count() == 0


def test_hybrid_bookkeeping(spark, small_dir):
    rows = factors.hybrid_rows(spark, small_dir)
    no_factors = rows.where(F.col("predicted_residual").isNull())
    assert no_factors.where(F.col("prediction") != F.col("bias_prediction")).count() == 0
    ev = {r["split"]: r for r in factors.evaluate_hybrid(spark, small_dir).collect()}
    holdout = {r["split"]: r for r in models.evaluate_holdout(spark, small_dir).collect()}
    for split in ("test", "validation"):
        assert ev[split]["n"] == holdout[split]["n"]
    assert ev["test"]["n_no_factors"] == 0


def test_factor_vectors_have_the_chosen_rank(spark, small_dir):
    rank, _ = factors.chosen(spark, small_dir)
    vec = factors.fit_factors(spark, small_dir)
    assert vec.where(F.size("factors") != rank).count() == 0
    residuals = factors.residual_rows(spark, small_dir)
    n_users = residuals.select("user_id").distinct().count()
    assert vec.where(F.col("side") == "user").count() == n_users
    tune = factors.tune_factors(spark, small_dir).collect()
    assert len(tune) == len(factors.RANKS) * len(factors.REGS)
    assert sum(r["is_best"] for r in tune) == 1


@pytest.mark.parametrize("which", ["small_dir"])
def test_holdout_triples_are_written_per_split(spark, request, which):
    folder = request.getfixturevalue(which)
    rows = factors.export_holdout_triples(spark, folder)
    counts = {r["split"]: r["count"] for r in rows.groupBy("split").count().collect()}
    assert set(counts) == {"test", "validation"}
    assert all(not math.isnan(v) for v in [r["rating"] for r in rows.collect()])


def test_factorization_gains_on_clean_ratings(spark, medium_dir):
    rows = factors.factorization_gain(spark, medium_dir).collect()
    assert len(rows) == 10 and len({(r.n, r.basis, r.rmse_bias) for r in rows}) == 2
    assert max(r.gain for r in rows if r.basis == "on_scale") > 0


def test_recommendations_keep_their_laws(spark, small_dir):
    rows = factors.recommend_movies(spark, small_dir).toPandas().sort_values(["user_id", "position"])
    current = data.current_ratings(spark, small_dir).where("rating between 0.5 and 5").toPandas()
    log = tables.rating_log(spark, small_dir).select("user_id", "movie_id").distinct().toPandas()
    known = set(tables.movies(spark, small_dir).toPandas()["movie_id"]) & set(current["movie_id"])
    seen = log[log["movie_id"].isin(known)].groupby("user_id").size()
    sizes = rows.groupby("user_id").size()
    for user in set(current["user_id"]):
        assert sizes.get(user, 0) == min(10, len(known) - seen.get(user, 0))
    assert set(rows["movie_id"]) <= known and not rows.duplicated(["user_id", "movie_id"]).any()
    assert rows.merge(log, on=["user_id", "movie_id"]).empty
    assert (rows.groupby("user_id")["prediction"].diff().fillna(0) <= 0).all()
