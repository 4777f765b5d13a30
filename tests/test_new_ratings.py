"""Features, predictions and scores of ratings that a model has not seen, against SQL and their laws."""

from __future__ import annotations

import glob
import os
import shutil

import pytest
from ratingkit.jobs import JOBS
from ratingkit.plans.reference import reference_sql
from ratingkit.sources import tables
from ratingkit.streaming import jobs as streams
from tests.oracle import assert_same


@pytest.mark.parametrize("name", ["prior_rating_features", "gain_significance", "neighbour_predictions", "stream_score_ratings"])
def test_larger_dataset_equals_sql(spark, medium_dir, name):
    assert_same(JOBS[name](spark, medium_dir), medium_dir, reference_sql(name))


@pytest.mark.parametrize("which", ["small_dir", "medium_dir", "odd_dir"])
def test_plain_recommendations_equal_sql(spark, request, which):
    folder = request.getfixturevalue(which)
    assert_same(JOBS["evaluate_recommendations"](spark, folder).drop("combined"), folder, reference_sql("plain_recommendations"))


def test_gains_are_differences_of_squared_errors(spark, medium_dir):
    gains = {r.model: r for r in JOBS["gain_significance"](spark, medium_dir).collect()}
    rmse = {r.model: r.rmse for r in JOBS["score_bias_models"](spark, medium_dir).collect()}
    assert sorted(gains) == list(range(1, 8))
    for model, row in gains.items():
        if rmse[model] is not None and rmse[row.parent] is not None:
            assert row.gain == pytest.approx(rmse[row.parent] ** 2 - rmse[model] ** 2, abs=1e-9)


def test_scoring_goes_on_after_a_stop(spark, small_dir, scratch):
    """The kept model is used again even though the ratings it came from are gone."""
    movies = tables.movies(spark, small_dir)
    first = streams.kept_model(spark, small_dir, f"{scratch}/model")
    again = streams.kept_model(spark, "/no/such/folder", f"{scratch}/model")
    assert again.mu == first.mu
    tables.rating_lines(spark, small_dir).repartition(4).write.parquet(f"{scratch}/staged")
    os.makedirs(f"{scratch}/source")
    files = sorted(glob.glob(f"{scratch}/staged/part-*.parquet"))
    for model, part in ((first, files[:2]), (again, files[2:]), (again, [])):
        for file in part:
            shutil.copy(file, f"{scratch}/source")
        got = streams.score_lines(spark, f"{scratch}/source", model, movies, f"{scratch}/sink", f"{scratch}/checkpoint", files_per_trigger=1)
    assert_same(got, small_dir, reference_sql("stream_score_ratings"))
