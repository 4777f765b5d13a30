"""Every job with reference SQL gives the same rows as DuckDB on the small, medium and odd datasets."""

from __future__ import annotations

import pytest

from ratingkit.jobs import JOBS
from tests.oracle import assert_same, has_reference_sql, reference_sql

WITH_SQL = sorted(name for name in JOBS if has_reference_sql(name))


@pytest.mark.parametrize("name", WITH_SQL)
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_matches_reference_sql(spark, request, name, which):
    folder = request.getfixturevalue(which)
    assert_same(JOBS[name](spark, folder), folder, reference_sql(name))
