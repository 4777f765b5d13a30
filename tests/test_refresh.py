"""The refreshed bias model against a direct computation in pandas."""

from __future__ import annotations

import pandas as pd
import pytest

from ratingkit.plans import data, models
from ratingkit.sources import tables


def effects(ratings: pd.DataFrame, movies: pd.DataFrame) -> dict:
    rows = ratings.merge(movies[["movie_id", "genres"]], on="movie_id", how="left")
    rows["genres"] = rows["genres"].astype(object).where(rows["genres"].notna(), None)
    mean = rows["rating"].mean()
    out, left = {("mean", None): (mean, len(rows))}, rows["rating"] - mean
    for effect, column in (("movie", "movie_id"), ("user", "user_id"), ("genres", "genres")):
        keys = rows[column].map(lambda x: (effect, None if x is None else str(x)))
        sums = left.groupby(keys).agg(["sum", "count"])
        bias = sums["sum"] / (sums["count"] + models.LAM)
        left = left - keys.map(bias)
        out |= {key: (bias[key], n) for key, n in sums["count"].items()}
    return out


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_refreshed_effects_and_their_previous_values(spark, request, which):
    folder = request.getfixturevalue(which)
    new = effects(data.merge_rating_drop(spark, folder).toPandas(), data.upsert_movie_catalog(spark, folder).toPandas())
    old = effects(data.current_ratings(spark, folder).toPandas(), tables.movies(spark, folder).toPandas())
    got = models.refresh_bias_model(spark, folder).collect()
    assert len(got) == len(new)
    for row in got:
        assert (row.bias, row.n) == pytest.approx(new[row.effect, row.key], abs=1e-9)
        before = old.get((row.effect, row.key))
        assert row.previous_bias == (None if before is None else pytest.approx(before[0], abs=1e-9))
