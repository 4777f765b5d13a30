"""Estimates stay within their promised distance of the exact answers."""

from __future__ import annotations

import bisect
from collections import Counter

import pytest

from ratingkit.plans import data
from ratingkit.sources import tables


@pytest.fixture(scope="module", params=["small_dir", "medium_dir", "odd_dir"])
def case(request, spark):
    folder = request.getfixturevalue(request.param)
    return folder, [tuple(r) for r in tables.usable_ratings(spark, folder).select("user_id", "movie_id", "rating").collect()]


def assert_rank(values: list, value, p: float):
    """``value`` occurs in the sorted ``values`` and one of its ranks is within a hundredth of ``p``."""
    lo, hi = bisect.bisect_left(values, value), bisect.bisect_right(values, value)
    assert lo < hi and lo - 0.01 * len(values) <= p * len(values) <= hi + 0.01 * len(values)


def test_distinct_counts(spark, case):
    folder, rows = case
    got = data.approx_cardinality(spark, folder).first()
    exact = len({u for u, _, _ in rows}), len({m for _, m, _ in rows}), len({(u, m) for u, m, _ in rows})
    assert all(abs(a - b) <= 0.05 * b for a, b in zip(got, exact))


def test_rating_quantiles(spark, case):
    folder, rows = case
    got = data.approx_rating_quantiles(spark, folder).collect()
    assert [r.p for r in got] == [0.25, 0.5, 0.75]
    for r in got:
        assert_rank(sorted(x for _, _, x in rows), r.value, r.p)


def test_activity_quantiles(spark, case):
    folder, rows = case
    got = data.approx_movie_activity_quantiles(spark, folder).collect()
    counts = {"user": sorted(Counter(u for u, _, _ in rows).values()), "movie": sorted(Counter(m for _, m, _ in rows).values())}
    assert sorted((r.entity, r.p) for r in got) == [(e, p) for e in ("movie", "user") for p in (0.5, 0.9, 0.99, 1.0)]
    for r in got:
        assert_rank(counts[r.entity], r.value, r.p)
        assert r.p < 1 or r.value == counts[r.entity][-1]
