"""Movie similarity and the yearly back-test against direct computations, and outputs that later applications find again."""

from __future__ import annotations

import itertools
import math
import random

import pytest

from ratingkit import workspace
from ratingkit.jobs import JOBS
from ratingkit.plans import data


def test_each_year_trains_on_all_before(spark, medium_dir):
    rows = JOBS["yearly_backtest"](spark, medium_dir).orderBy("year").collect()
    assert len(rows) > 5 and all(a.n_train + a.n == b.n_train for a, b in zip(rows, rows[1:]))


@pytest.mark.parametrize("name", ["residual_triples", "read_triples", "export_holdout_triples", "prediction_file_roundtrip"])
def test_files_are_found_again(spark, small_dir, name, monkeypatch):
    """A later application knows nothing of this one; changed code writes anew beside the old files."""
    first = JOBS[name](spark, small_dir).count()
    workspace._MEMO.clear()
    assert JOBS[name](spark, small_dir).count() == first
    if name == "prediction_file_roundtrip":
        return  # changed code would tune the factorization again
    monkeypatch.setattr(workspace, "code_version", lambda: "changed")
    workspace._MEMO.clear()
    assert JOBS[name](spark, small_dir).count() == first
    workspace._MEMO.clear()


def test_catalog_takes_in_new_movies_and_keeps_updates(spark, scratch):
    """All titles are made up."""
    movies = lambda rows: spark.createDataFrame(rows, "movie_id long, title string, genres string").write.mode("overwrite").parquet(f"{scratch}/movies.parquet")
    lines = lambda rows: spark.createDataFrame(rows, "line_no long, line string").write.mode("overwrite").parquet(f"{scratch}/movie_lines.parquet")
    merged = lambda: sorted(tuple(r) for r in data.upsert_movie_catalog(spark, scratch).collect())
    movies([(1, "One (1990)", "Drama"), (2, "Two (1991)", None)])
    lines([(1, "2::Two, again (1991)::Comedy")])
    want = [(1, "One (1990)", "Drama", "catalog"), (2, "Two, again (1991)", "Comedy", "update")]
    assert merged() == want and merged() == want
    movies([(1, "One (1990)", "Drama"), (2, "Two (1991)", None), (3, "Three (1992)", "War")])
    lines([(1, "4::Four (1993)::Drama")])
    assert merged() == [*want, (3, "Three (1992)", "War", "catalog"), (4, "Four (1993)", "Drama", "update")]
