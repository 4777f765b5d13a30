"""Look up the DuckDB SQL that states what a job returns, where SQL can state it.

SQL lives either in ``plans/sql/<job>.sql`` or as a ``<JOB>_SQL`` constant in
the ``*_sql`` module beside the job's code.  The statements read the dataset's
tables as views named after them (``rating_log``, ``movies``, ...).
"""

from __future__ import annotations

import importlib
from importlib import resources

SQL_MODULES = (
    "ratingkit.plans.splits_sql",
    "ratingkit.plans.models_sql",
    "ratingkit.plans.data_sql",
    "ratingkit.plans.clustering_sql",
    "ratingkit.streaming.streams_sql",
)


def reference_sql(name: str) -> str | None:
    f = resources.files("ratingkit.plans").joinpath("sql", f"{name}.sql")
    if f.is_file():
        return f.read_text()
    for mod in SQL_MODULES:
        try:
            m = importlib.import_module(mod)
        except ModuleNotFoundError:
            continue
        value = getattr(m, f"{name.upper()}_SQL", None)
        if value is not None:
            return value
    return None
