"""Ordered bias models: a global mean plus per-key effects fitted one after another.

Start from ``e = rating - mu``.  For each effect in order, the bias of a key is
``sum(e) / (n + lam)`` over its rows, and it is subtracted from ``e`` before
the next effect is fitted.  ``lam = 0`` gives plain means.  This is one ordered
pass, not a joint least-squares fit.

The fitter carries several penalties at once: every effect table holds one
array ``b`` with a bias per penalty.  Sums per penalty are ordinary aggregate
columns, so a whole grid of penalties costs one aggregation per effect, and an
array column keeps the row narrow for whole-stage code generation.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratingkit.functions import utc_hour, utc_week_of_year, utc_year

Store = Callable[[DataFrame, str], DataFrame]

EFFECT_KEYS = {
    "movie": "movie_id",
    "user": "user_id",
    "genres": "genres",
    "hour": "hour",
    "week": "week",
    "year": "year",
}
NULLABLE_KEYS = {"genres"}
# The user table is the largest; rows are shuffled for it while they are narrow.
JOIN_ORDER = ("user", "movie", "genres", "hour", "week", "year")


def _keep(df: DataFrame, name: str) -> DataFrame:
    return df


def with_model_keys(rows: DataFrame, movies: DataFrame) -> DataFrame:
    """Add every effect key: the movie's whole genres string, and UTC hour, week and year."""
    genres = movies.select("movie_id", "genres")
    return rows.join(genres, "movie_id", "left").withColumns(
        {
            "hour": utc_hour("rated_epoch"),
            "week": utc_week_of_year("rated_epoch"),
            "year": utc_year("rated_epoch"),
        }
    )


def _attach(df: DataFrame, table: DataFrame, effect: str) -> DataFrame:
    """Join one effect table, adding column ``_b_<effect>`` (the bias array)."""
    key = EFFECT_KEYS[effect]
    left, right = df.alias("l"), table.select(F.col(key).alias("_rk"), F.col("b").alias(f"_b_{effect}"))
    same = F.col(f"l.{key}").eqNullSafe(F.col("_rk")) if key in NULLABLE_KEYS else F.col(f"l.{key}") == F.col("_rk")
    return left.join(right, same, "left").select("l.*", f"_b_{effect}")


def attach_effects(df: DataFrame, tables: dict[str, DataFrame]) -> DataFrame:
    for effect in sorted(tables, key=JOIN_ORDER.index):
        df = _attach(df, tables[effect], effect)
    return df


def _residual(j: int, effects: Sequence[str]) -> Column:
    e = F.col("rating") - F.col("_mu")
    for eff in effects:
        e = e - F.col(f"_b_{eff}")[j]
    return e


def fit_chain(rows: DataFrame, effects: Sequence[str], lams: Sequence[float], mu: float, store: Store = _keep) -> dict[str, DataFrame]:
    """Fit ``effects`` in order on training rows; returns effect -> table ``(key, n, b)``."""
    tables: dict[str, DataFrame] = {}
    for effect in effects:
        key = EFFECT_KEYS[effect]
        df = attach_effects(rows, tables).withColumn("_mu", F.lit(float(mu)))
        sums = [F.sum(_residual(j, list(tables))).alias(f"_s{j}") for j in range(len(lams))]
        agg = df.groupBy(key).agg(F.count(F.lit(1)).alias("n"), *sums)
        biases = F.array(*[F.col(f"_s{j}") / (F.col("n") + F.lit(float(lam))) for j, lam in enumerate(lams)])
        tables[effect] = store(agg.select(key, "n", biases.alias("b")), f"effect_{effect}")
    return tables


def fit_genres_and_time(
    train: DataFrame, mu: float, tables: dict[str, DataFrame], lams: Sequence[float], keys: Sequence[str], store: Store = _keep
) -> tuple[DataFrame, dict[str, DataFrame]]:
    """The genres effect after the given effects, and the mean residual per hour, week and year after all of these.

    The time effects use the first of ``lams``.  A time effect's residuals are those before the genres
    effect less one number per genres value, so sums per genres and time give both, and the training
    rows meet their users' effects once.
    """
    df = attach_effects(train, tables).withColumn("_mu", F.lit(float(mu)))
    df = df.withColumns({f"_e{j}": _residual(j, list(tables)) for j in range(len(lams))})
    sums = [F.sum(f"_e{j}").alias(f"_s{j}") for j in range(len(lams))]
    grouped = df.groupingSets([["genres", k] for k in keys], "genres", *keys).agg(
        F.count(F.lit(1)).alias("n"), F.count("_e0").alias("_m"), *sums, *[F.grouping(k).alias(f"_g_{k}") for k in keys]
    )
    grouped = store(grouped, "genres_time_sums")
    totals = grouped.where(F.col(f"_g_{keys[0]}") == 0).groupBy("genres").agg(F.sum("n").alias("n"), *[F.sum(f"_s{j}").alias(f"_s{j}") for j in range(len(lams))])
    biases = F.array(*[F.col(f"_s{j}") / (F.col("n") + F.lit(float(lam))) for j, lam in enumerate(lams)])
    genres = store(totals.select("genres", "n", biases.alias("b")), "effect_genres")
    left = _attach(grouped, genres, "genres").withColumn("_left", F.col("_s0") - F.col("_m") * F.col("_b_genres")[0])
    time = {}
    for k in keys:
        mean = F.array(F.sum("_left") / F.sum("_m")).alias("b")
        time[k] = store(left.where(F.col(f"_g_{k}") == 0).groupBy(k).agg(F.sum("n").alias("n"), mean), f"effect_{k}")
    return genres, time


@dataclass
class BiasModel:
    """A fitted bias model: ``mu`` plus effect tables, using bias ``index`` of each table's array."""

    mu: float
    n_train: int
    tables: dict[str, DataFrame]
    index: dict[str, int] = field(default_factory=dict)

    def bias(self, effect: str) -> Column:
        return F.col(f"_b_{effect}")[self.index.get(effect, 0)]

    def predict(self, rows: DataFrame, cold: str = "null", prediction: str = "prediction") -> DataFrame:
        """Add the prediction (``mu`` plus the row's effects; never clipped) and ``n_missing``.

        With ``cold='null'`` a row missing any effect gets a NULL prediction;
        with ``cold='zero'`` a missing effect counts as 0.
        """
        cols = rows.columns
        df = attach_effects(rows, self.tables)
        pred = F.lit(self.mu)
        missing = F.lit(0)
        for eff in self.tables:
            b = self.bias(eff)
            pred = pred + (F.coalesce(b, F.lit(0.0)) if cold == "zero" else b)
            missing = missing + F.when(b.isNull(), 1).otherwise(0)
        return df.select(*cols, pred.alias(prediction), missing.alias("n_missing"))

    def effect_rows(self) -> DataFrame:
        """The model as ``(effect, key, bias, n)`` rows: one 'mean' row, then one per key of each effect."""
        spark = next(iter(self.tables.values())).sparkSession if self.tables else None
        mean = spark.createDataFrame(
            [("mean", None, float(self.mu), int(self.n_train))], "effect string, key string, bias double, n bigint"
        )
        parts = [mean]
        for eff, t in self.tables.items():
            parts.append(
                t.select(
                    F.lit(eff).alias("effect"),
                    F.col(EFFECT_KEYS[eff]).cast("string").alias("key"),
                    F.col("b")[self.index.get(eff, 0)].alias("bias"),
                    F.col("n").cast("bigint").alias("n"),
                )
            )
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out


def from_effect_rows(rows: DataFrame) -> BiasModel:
    """The model of movie, user and genres effects that ``effect_rows`` turned into ``rows``."""
    mean = rows.where("effect = 'mean'").first()
    types = {"movie": "long", "user": "long", "genres": "string"}
    tables = {
        effect: rows.where(F.col("effect") == effect).select(F.col("key").cast(kind).alias(EFFECT_KEYS[effect]), "n", F.array("bias").alias("b"))
        for effect, kind in types.items()
    }
    return BiasModel(mean.bias, mean.n, tables)


def mean_and_count(train: DataFrame) -> tuple[float, int]:
    r = train.agg(F.avg("rating").alias("mu"), F.count(F.lit(1)).alias("n")).first()
    return float(r["mu"]), int(r["n"])


def fit_biases(
    train: DataFrame, effects: Sequence[str] = ("movie", "user", "genres"), lam: float = 0.0, store: Store = _keep
) -> BiasModel:
    """Fit one model with one penalty on rows that already carry the effect keys."""
    mu, n = mean_and_count(train)
    tables = fit_chain(train, effects, [lam], mu, store=store)
    return BiasModel(mu, n, tables)


def rmse(df: DataFrame, label: str = "rating", prediction: str = "prediction", by: Sequence[str] = ()) -> DataFrame:
    """``sqrt(mean((label - prediction)^2))``; NULL when any row is unscored, which ``n_unscored`` counts."""
    err = F.pow(F.col(label) - F.col(prediction), 2)
    agg = df.groupBy(*by).agg(
        F.sqrt(F.avg(err)).alias("_r"),
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col(prediction).isNull()).alias("n_unscored"),
    )
    return agg.select(*by, F.when(F.col("n_unscored") == 0, F.col("_r")).alias("rmse"), "n", "n_unscored")
