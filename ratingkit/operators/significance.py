"""Gains of one model over another with a standard error that respects users.

The ratings of one user are not independent, so the errors are added up per
user first and the spread is taken between users.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def mean_gains(rows: DataFrame, gains: dict[int, Column], store: Callable[[DataFrame, str], DataFrame]) -> DataFrame:
    """The mean of every column in ``gains`` over all rows, as (model, n, n_users, gain, standard_error)."""
    users = rows.groupBy("user_id").agg(F.count("*").alias("rows"), *[F.sum(gain).alias(f"gain_{model}") for model, gain in gains.items()])
    each = F.explode(F.array(*[F.struct(F.lit(model).alias("model"), F.col(f"gain_{model}").alias("total")) for model in gains]))
    totals = store(users.select("rows", each.alias("of")).select("of.model", "rows", "of.total"), "user_gains")
    means = totals.groupBy("model").agg(
        F.sum("rows").alias("n"), F.count("*").alias("n_users"), (F.sum("total") / F.sum("rows")).alias("gain")
    )
    apart = F.col("total") - F.col("gain") * F.col("rows")
    return (
        totals.join(F.broadcast(means), "model")  # one row per model
        .groupBy("model", "n", "n_users", "gain")
        .agg((F.sqrt(F.sum(apart * apart)) / F.col("n")).alias("standard_error"))
    )
