"""Bias-model jobs: fit models 0-7 on the training rows, score them, tune the penalty.

Models 1-3 are prefixes of one ordered pass (movie, user, genres; no penalty);
models 4-6 add an hour, week or year effect to model 3; model 7 shrinks the
three effects of model 3 by one penalty.  The plain and the penalized pass are
fitted together, as two entries of each effect's bias array, and the genres and the three
time effects come from one grouping-sets aggregation.  Every effect table is stored
once per application and shared by all jobs.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ratingkit import workspace
from ratingkit.operators import backtest, biases, crossval, significance
from ratingkit.operators.biases import BiasModel
from ratingkit.plans import data, splits
from ratingkit.sources import tables

LAM = 4.75
CV_LAMS = crossval.penalty_grid(2.0, 14.0, 0.25)
TIME_KEYS = ("hour", "week", "year")
MODEL_NAMES = {
    0: "global mean",
    1: "movie effect",
    2: "movie + user effects",
    3: "movie + user + genres effects",
    4: "model 3 + hour effect",
    5: "model 3 + week effect",
    6: "model 3 + year effect",
    7: "regularized movie + user + genres effects",
}
#: The model that each model builds on.
PARENTS = {1: 0, 2: 1, 3: 2, 4: 3, 5: 3, 6: 3, 7: 3}


def _keyed(spark: SparkSession, folder: str, side: str) -> DataFrame:
    source = {"train": splits.train, "test": splits.test, "validation": splits.validation}[side]
    rows = source(spark, folder)
    cat = tables.movies(spark, folder)
    return workspace.materialize(
        spark, f"keyed_{side}", {"folder": folder}, lambda: biases.with_model_keys(rows, cat)
    )


def train_rows(spark: SparkSession, folder: str) -> DataFrame:
    return _keyed(spark, folder, "train")


def test_rows(spark: SparkSession, folder: str) -> DataFrame:
    return _keyed(spark, folder, "test")


def validation_rows(spark: SparkSession, folder: str) -> DataFrame:
    return _keyed(spark, folder, "validation")


@dataclass
class Fitted:
    """Effect tables of the shared fit: bias index 0 is unpenalized, index 1 uses ``lam``."""

    mu: float
    n_train: int
    chain: dict[str, DataFrame]
    time: dict[str, DataFrame]

    def model(self, number: int) -> BiasModel:
        base = {e: self.chain[e] for e in ("movie", "user", "genres")}
        if number == 0:
            return BiasModel(self.mu, self.n_train, {})
        if number in (1, 2, 3):
            keep = ("movie", "user", "genres")[:number]
            return BiasModel(self.mu, self.n_train, {e: base[e] for e in keep})
        if number in (4, 5, 6):
            extra = TIME_KEYS[number - 4]
            return BiasModel(self.mu, self.n_train, {**base, extra: self.time[extra]})
        if number == 7:
            return BiasModel(self.mu, self.n_train, base, index={e: 1 for e in base})
        raise ValueError(f"no model {number}")


def fitted(spark: SparkSession, folder: str, lam: float = LAM) -> Fitted:
    def build() -> Fitted:
        train = train_rows(spark, folder)
        mu, n = biases.mean_and_count(train)
        lams = [0.0, lam]
        chain = biases.fit_chain(train, ("movie", "user"), lams, mu, store=workspace.store)
        genres, time = biases.fit_genres_and_time(train, mu, chain, lams, TIME_KEYS, store=workspace.store)
        return Fitted(mu, n, {**chain, "genres": genres}, time)

    return workspace.memo(spark, "bias_fit", {"folder": folder, "lam": lam}, build)


def _effect_rows(spark: SparkSession, folder: str, number: int) -> DataFrame:
    return fitted(spark, folder).model(number).effect_rows()


def global_mean_model(spark: SparkSession, folder: str) -> DataFrame:
    fit = fitted(spark, folder)
    scored = fit.model(0).predict(test_rows(spark, folder))
    score = biases.rmse(scored)
    return score.select(
        F.lit(fit.mu).alias("mu"), F.lit(fit.n_train).cast("bigint").alias("n_train"), "rmse", F.col("n").alias("n_test")
    )


def movie_effect_model(spark: SparkSession, folder: str) -> DataFrame:
    return _effect_rows(spark, folder, 1)


def user_effect_model(spark: SparkSession, folder: str) -> DataFrame:
    return _effect_rows(spark, folder, 2)


def genre_effect_model(spark: SparkSession, folder: str) -> DataFrame:
    return _effect_rows(spark, folder, 3)


def hour_effect_model(spark: SparkSession, folder: str) -> DataFrame:
    return _effect_rows(spark, folder, 4)


def week_effect_model(spark: SparkSession, folder: str) -> DataFrame:
    return _effect_rows(spark, folder, 5)


def year_effect_model(spark: SparkSession, folder: str) -> DataFrame:
    return _effect_rows(spark, folder, 6)


def regularized_model(spark: SparkSession, folder: str) -> DataFrame:
    return _effect_rows(spark, folder, 7)


def predict_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Model 7 predictions for every test row; NULL where an effect is missing."""
    scored = fitted(spark, folder).model(7).predict(test_rows(spark, folder), cold="null")
    return scored.select(*tables.RATING_COLUMNS, "prediction")


def predictions(mu: float, bias: Callable[[str, int], Column]) -> dict[int, Column]:
    """Models 0-7 over rows with all effects attached; ``bias`` gives entry 0 (plain) or 1 (penalized) of an effect."""
    chain = [F.lit(mu)]
    for effect in ("movie", "user", "genres"):
        chain.append(chain[-1] + bias(effect, 0))
    timed = [chain[3] + bias(effect, 0) for effect in TIME_KEYS]
    penalized = F.lit(mu) + bias("movie", 1) + bias("user", 1) + bias("genres", 1)
    return dict(enumerate([*chain, *timed, penalized]))


def score_bias_models(spark: SparkSession, folder: str, lam: float = LAM) -> DataFrame:
    """Test RMSE of models 0-7 in one pass over the test rows; model 7 uses the penalty ``lam``."""
    fit = fitted(spark, folder, lam)
    rows = biases.attach_effects(test_rows(spark, folder), {**fit.chain, **fit.time})
    preds = predictions(fit.mu, lambda effect, k: F.col(f"_b_{effect}")[k])
    aggs = [F.count(F.lit(1)).alias("n")]
    for m, p in preds.items():
        aggs.append(F.avg(F.pow(F.col("rating") - p, 2)).alias(f"_mse{m}"))
        aggs.append(F.count_if(p.isNull()).alias(f"_miss{m}"))
    agg = rows.agg(*aggs)
    per_model = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(m).alias("model"),
                    F.when(F.col(f"_miss{m}") == 0, F.sqrt(F.col(f"_mse{m}"))).alias("rmse"),
                    F.col(f"_miss{m}").alias("n_unscored"),
                )
                for m in preds
            ]
        )
    ).alias("s")
    return agg.select(per_model, "n").select("s.model", "s.rmse", "n", "s.n_unscored")


def gain_significance(spark: SparkSession, folder: str) -> DataFrame:
    """How much each model lowers its parent's squared error on the test rows, and whether that could be chance."""
    fit = fitted(spark, folder)
    rows = biases.attach_effects(test_rows(spark, folder), {**fit.chain, **fit.time})
    preds = predictions(fit.mu, lambda effect, k: F.coalesce(F.col(f"_b_{effect}")[k], F.lit(0.0)))
    error = {model: F.pow(F.col("rating") - guess, 2) for model, guess in preds.items()}
    gains = significance.mean_gains(rows, {model: error[parent] - error[model] for model, parent in PARENTS.items()}, workspace.store)
    parent = F.create_map(*[F.lit(x) for pair in PARENTS.items() for x in pair])
    return gains.select("model", parent[F.col("model")].alias("parent"), "n", "n_users", "gain", "standard_error")


def evaluate_holdout(spark: SparkSession, folder: str) -> DataFrame:
    """Model 7, fitted on train only, scored on test and validation; missing effects count 0."""
    model = fitted(spark, folder).model(7)
    rows = test_rows(spark, folder).withColumn("split", F.lit("test")).unionByName(
        validation_rows(spark, folder).withColumn("split", F.lit("validation"))
    )
    scored = model.predict(rows, cold="zero")
    return scored.groupBy("split").agg(
        F.sqrt(F.avg(F.pow(F.col("rating") - F.col("prediction"), 2))).alias("rmse"),
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("n_missing") > 0).alias("n_cold"),
    )


def cross_validate_penalty(
    spark: SparkSession, folder: str, lams: list[float] | None = None
) -> DataFrame:
    """Five-fold sweep of model 7 over the penalty grid.

    Each fold is stored as it finishes, so a stopped sweep only fits the folds
    still missing when it is started again, in a new application too.
    """
    lams = CV_LAMS if lams is None else lams
    genres = tables.movies(spark, folder).select("movie_id", "genres")
    users = workspace.materialize(spark, "cv_users", {"folder": folder}, lambda: crossval.by_user(splits.folded(spark, folder)))
    totals = workspace.materialize(
        spark, "cv_movies", {"folder": folder}, lambda: crossval.totals_by_user(users, splits.FOLDS["k"]).join(genres, "movie_id", "left")
    )
    if totals.count() > crossval.MOST_MOVIES:
        cold = (F.col("alone") | F.col("single")).alias("cold")
        rows = users.select("user_id", "alone", F.inline("cells")).join(totals, "movie_id")
        validate, rows = crossval.cross_validate, rows.select("user_id", "movie_id", "rating", "fold", "genres", cold)
    else:
        validate, rows = crossval.cross_validate_users, users

    def fold(k: int) -> DataFrame:
        return workspace.materialize(
            spark, "cv_fold", {"folder": folder, "lams": lams, "fold": k}, lambda: validate(rows, totals, lams, k, store=workspace.store)
        )

    with ThreadPoolExecutor() as pool:  # each fold alone leaves most of a cluster idle
        every = reduce(DataFrame.unionByName, pool.map(fold, range(splits.FOLDS["k"])))
    return every.select(F.col("cv_fold").cast("int").alias("cv_fold"), "lam", "rmse", "n")


def select_penalty(spark: SparkSession, folder: str) -> DataFrame:
    return crossval.select_penalty(cross_validate_penalty(spark, folder))


def best_penalty(spark: SparkSession, folder: str) -> float:
    return float(select_penalty(spark, folder).where("is_best").first()["lam"])


def model_leaderboard(spark: SparkSession, folder: str) -> DataFrame:
    """RMSE of models 0-7 on test and of the tuned model 7 on validation, with gains over parents.

    Model 7 uses the penalty chosen by cross-validation.  Parents: each of
    models 1-3 the one before, models 4-7 model 3, nothing for model 0 and for
    the validation row.  ``improvement`` is the parent's RMSE minus the
    model's; ``overall_improvement`` is measured from the first model scored on
    the same split.  All models come from one fit, and each split is scored once.
    """
    lam = best_penalty(spark, folder)
    test_scores = score_bias_models(spark, folder, lam)
    v7 = biases.rmse(fitted(spark, folder, lam).model(7).predict(validation_rows(spark, folder), cold="zero"))
    rows = test_scores.select("model", F.lit("test").alias("split"), "rmse").unionByName(
        v7.select(F.lit(7).alias("model"), F.lit("validation").alias("split"), "rmse")
    )
    rows = workspace.store(rows, "leaderboard_scores")
    parents = spark.createDataFrame(
        [(1, "test", 0), (2, "test", 1), (3, "test", 2), (4, "test", 3), (5, "test", 3), (6, "test", 3), (7, "test", 3)],
        "model int, split string, parent int",
    )
    firsts = rows.groupBy("split").agg(F.min_by("rmse", "model").alias("first_rmse"))
    parent_scores = rows.select(F.col("model").alias("parent"), "split", F.col("rmse").alias("parent_rmse"))
    board = (
        rows.join(parents, ["model", "split"], "left")
        .join(parent_scores, ["parent", "split"], "left")
        .join(firsts, "split")
    )
    names = F.create_map(*[x for m, name in MODEL_NAMES.items() for x in (F.lit(m), F.lit(name))])
    return board.select(
        "model",
        names[F.col("model")].alias("name"),
        "split",
        F.lit(lam).alias("lam"),
        "rmse",
        (F.col("parent_rmse") - F.col("rmse")).alias("improvement"),
        F.when(F.col("first_rmse") != F.col("rmse"), F.col("first_rmse") - F.col("rmse")).alias("overall_improvement"),
    )


def refresh_bias_model(spark: SparkSession, folder: str) -> DataFrame:
    """Take in the delivered ratings and catalog update, refit the regularized model and show how each effect moved.

    ``previous_bias`` is the effect before the deliveries, null for new keys.
    """

    def refit(rows: DataFrame, movies: DataFrame, name: str) -> DataFrame:
        keyed = workspace.store(biases.with_model_keys(rows, movies), f"{name}_ratings")
        return workspace.store(biases.fit_biases(keyed, lam=LAM, store=workspace.store).effect_rows(), f"{name}_effects")

    new = refit(data.merge_rating_drop(spark, folder), data.upsert_movie_catalog(spark, folder), "refreshed")
    old = refit(data.current_ratings(spark, folder), tables.movies(spark, folder), "previous")
    old = old.select(F.col("effect").alias("old_effect"), F.col("key").alias("old_key"), F.col("bias").alias("previous_bias"))
    same = (F.col("effect") == F.col("old_effect")) & F.col("key").eqNullSafe(F.col("old_key"))
    return new.join(old, same, "left").select("effect", "key", "bias", "n", "previous_bias")


def yearly_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """How well the regularized model of all earlier ratings predicts each year's, and how much of it is new."""
    rows = biases.with_model_keys(tables.usable_ratings(spark, folder), tables.movies(spark, folder))
    return workspace.materialize(
        spark, "yearly_backtest", {"folder": folder, "lam": LAM}, lambda: backtest.yearly_backtest(rows, LAM, workspace.store)
    )
