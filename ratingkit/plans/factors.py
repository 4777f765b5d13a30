"""Factorization jobs: residual triples, ALS tuning and fitting, hybrid predictions and their scores.

The regularized bias model (model 7, penalty 4.75) explains the movie, user
and genre effects; user and movie vectors then factorize what it leaves on the training rows.
The hybrid prediction adds the predicted residual to the bias prediction and
is scored on the test rows and on the validation set.  The residuals are also
written as headerless ``user movie residual`` text for external tools, and the
test and validation rows as ``user movie rating`` text, one folder per split.
"""

from __future__ import annotations

import logging
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratingkit import workspace
from ratingkit.operators import biases, factor_tables, factors, neighbours, recommend, similarity
from ratingkit.plans import data, models, splits
from ratingkit.sources import tables, triples

log = logging.getLogger("ratingkit.factors")

RANKS = (10, 20, 30)
REGS = (0.01, 0.1)
TUNE_ITERATIONS = 10
FIT_ITERATIONS = 20
SEED = 1
FOLDS = 5
DEFAULT_RANK = 10
DEFAULT_REG = 0.1
GAIN_REGS = (0.1, 0.2, 0.3, 0.4, 0.5)
SCALE = (0.5, 5.0)
RECOMMEND_REG = 0.2
LEAST_COMMON_USERS = 25
IDENTITY = ["split", "user_id", "movie_id", "rated_epoch", "ingested_at"]


def residual_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Training rows with their regularized-model residual (rating minus the bias prediction)."""
    model = models.fitted(spark, folder).model(7)
    train = models.train_rows(spark, folder)

    def build() -> DataFrame:
        scored = model.predict(train, cold="zero")
        return scored.select("user_id", "movie_id", "rating", "rated_epoch", "ingested_at",
                             (F.col("rating") - F.col("prediction")).alias("residual"))

    return workspace.materialize(spark, "residual_rows", {"folder": folder, "lam": models.LAM}, build)


def residual_triples_path(spark: SparkSession, folder: str) -> str:
    """The folder of residual text triples."""

    def write(path: str) -> None:
        triples.write_triples(residual_rows(spark, folder), path, "user_id", "movie_id", "residual")

    return workspace.written(spark, "residual_triples", {"folder": folder, "lam": models.LAM}, write)


def residual_triples(spark: SparkSession, folder: str) -> DataFrame:
    residual_triples_path(spark, folder)
    return residual_rows(spark, folder).select("user_id", "movie_id", "residual")


def read_triples(spark: SparkSession, folder: str) -> DataFrame:
    """Read the residual triple folder back; rejected lines are counted, logged and kept in a quarantine folder."""
    path = residual_triples_path(spark, folder)
    parsed = workspace.store(triples.read_triples(spark, path), "triples_parsed")
    rejected = parsed.where(~F.col("ok"))
    n_rejected = rejected.count()
    if n_rejected:
        quarantine = workspace.written(
            spark, "rejected_triples", {"folder": folder, "file": path}, rejected.select(F.col("line").alias("value")).write.text
        )
        log.warning("%d triple lines rejected; kept under %s", n_rejected, quarantine)
    return parsed.where("ok").select("user_id", "movie_id", "value")


def export_holdout_triples(spark: SparkSession, folder: str) -> DataFrame:
    """Test and validation rows, written as 'user movie rating' text in one folder per split."""
    rows = splits.test(spark, folder).select(F.lit("test").alias("split"), "user_id", "movie_id", "rating").unionByName(
        splits.validation(spark, folder).select(F.lit("validation").alias("split"), "user_id", "movie_id", "rating")
    )
    stored = workspace.materialize(spark, "holdout_rows", {"folder": folder}, lambda: rows)

    def write(path: str) -> None:
        triples.write_triples(stored, path, "user_id", "movie_id", "rating", partition_by=["split"])

    log.info("holdout triples under %s", workspace.written(spark, "holdout_triples", {"folder": folder}, write))
    return stored


def tuning(spark: SparkSession, folder: str) -> list[tuple[int, float, float]]:
    shapes = [factors.Shape(rank, reg) for rank in RANKS for reg in REGS]

    def build():
        rows = factors.hash_folds(residual_rows(spark, folder), FOLDS, SEED, ["user_id", "movie_id", "rated_epoch", "ingested_at"])
        ratings = factors.by_user(rows, "residual", factors.most_movies(shapes), at_once=FOLDS)
        if ratings.movies is None:
            errors = factor_tables.tune(factor_tables.pieces(ratings), shapes, TUNE_ITERATIONS, SEED, FOLDS)
        else:
            errors = factors.tune(ratings, shapes, TUNE_ITERATIONS, SEED, FOLDS)
        return [(*shape, error) for shape, error in zip(shapes, errors)]

    return workspace.memo(spark, "factor_tuning", {"folder": folder}, build)


def fit_vectors(rows: DataFrame, label: str, shapes: list[factors.Shape]) -> DataFrame:
    """Fit all models to ``label`` and return their vectors."""
    ratings = factors.by_user(rows, label, factors.most_movies(shapes))
    if ratings.movies is None:
        return factor_tables.fit(factor_tables.pieces(ratings), shapes, FIT_ITERATIONS, SEED)
    return factors.factor_rows(ratings, shapes, factors.fit(ratings, shapes, FIT_ITERATIONS, SEED))


def tune_factors(spark: SparkSession, folder: str) -> DataFrame:
    """Cross-validated RMSE of every (rank, penalty); ``is_best`` marks the smallest."""
    grid = tuning(spark, folder)
    best = min(grid, key=lambda g: (g[2], g[0], g[1]))
    rows = [(r, reg, m, (r, reg) == best[:2]) for r, reg, m in grid]
    return spark.createDataFrame(rows, "rank int, reg_param double, rmse double, is_best boolean")


def chosen(spark: SparkSession, folder: str) -> tuple[int, float]:
    grid = tuning(spark, folder)
    if not grid:
        return DEFAULT_RANK, DEFAULT_REG
    best = min(grid, key=lambda g: (g[2], g[0], g[1]))
    return best[0], best[1]


def fit_factors(spark: SparkSession, folder: str) -> DataFrame:
    """User and movie vectors fitted to the residuals with the tuned rank and penalty."""
    rank, reg = chosen(spark, folder)

    def build() -> DataFrame:
        return fit_vectors(residual_rows(spark, folder), "residual", [factors.Shape(rank, reg)]).drop("model")

    return workspace.materialize(spark, "residual_factors", {"folder": folder, "rank": rank, "reg": reg}, build)


def _holdout_pairs(spark: SparkSession, folder: str) -> DataFrame:
    return models.test_rows(spark, folder).withColumn("split", F.lit("test")).unionByName(
        models.validation_rows(spark, folder).withColumn("split", F.lit("validation"))
    )


def predict_residuals(spark: SparkSession, folder: str) -> DataFrame:
    pairs = _holdout_pairs(spark, folder).select("split", "user_id", "movie_id")
    return factors.predict_pairs(pairs, fit_factors(spark, folder))


def hybrid_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Test and validation rows with bias prediction, predicted residual and their sum."""
    vectors = fit_factors(spark, folder)
    model = models.fitted(spark, folder).model(7)
    pairs = _holdout_pairs(spark, folder)

    def build() -> DataFrame:
        biased = model.predict(pairs, cold="zero", prediction="bias_prediction")
        with_res = factors.predict_pairs(biased, vectors)
        return with_res.select(
            *IDENTITY,
            "rating",
            "bias_prediction",
            "predicted_residual",
            (F.col("bias_prediction") + F.coalesce(F.col("predicted_residual"), F.lit(0.0))).alias("prediction"),
        )

    return workspace.materialize(spark, "hybrid_rows", {"folder": folder}, build)


def predict_hybrid(spark: SparkSession, folder: str) -> DataFrame:
    return hybrid_rows(spark, folder).select("split", "user_id", "movie_id", "rating", "prediction")


def evaluate_hybrid(spark: SparkSession, folder: str) -> DataFrame:
    return hybrid_rows(spark, folder).groupBy("split").agg(
        F.sqrt(F.avg(F.pow(F.col("rating") - F.col("prediction"), 2))).alias("rmse"),
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("predicted_residual").isNull()).alias("n_no_factors"),
    )


def final_assessment(spark: SparkSession, folder: str) -> DataFrame:
    """All models on test and validation rows, the bias model with factorization (8) included, with their gains.

    ``improvement`` is measured from the model that a model builds on,
    ``overall_improvement`` from the first model of the split.
    """
    test = models.score_bias_models(spark, folder).select(F.lit("test").alias("split"), F.col("model").cast("int").alias("model"), "rmse")
    holdout = models.evaluate_holdout(spark, folder).where("split = 'validation'").select("split", F.lit(7).alias("model"), "rmse")
    hybrid = evaluate_hybrid(spark, folder).select("split", F.lit(8).alias("model"), "rmse")
    scores = workspace.store(test.unionByName(holdout).unionByName(hybrid), "final_scores")
    parent = F.when(F.col("model").isin(4, 5, 6, 7), 3).when(F.col("model") > 0, F.col("model") - 1)
    before = scores.select("split", F.col("model").alias("parent"), F.col("rmse").alias("parent_rmse"))
    first = scores.groupBy("split").agg(F.min_by("rmse", "model").alias("first_rmse"), F.min("model").alias("first"))
    gain = lambda column: F.when(F.col("model") != F.col("first"), F.col(column) - F.col("rmse"))
    return (
        scores.withColumn("parent", parent)
        .join(before, ["split", "parent"], "left")
        .join(first, "split")
        .select("split", "model", "rmse", gain("parent_rmse").alias("improvement"), gain("first_rmse").alias("overall_improvement"))
    )


def factorization_gain(spark: SparkSession, folder: str) -> DataFrame:
    """What factorization adds to the bias model on unseen ratings, per penalty, with and without off-scale training ratings.

    Scores are taken over the test rows on the rating scale.  ``basis`` tells
    which training rows the models saw: all, or only those on the scale.
    """
    on_scale = F.col("rating").between(*SCALE)
    test = models.test_rows(spark, folder).where(on_scale)
    shapes = [factors.Shape(DEFAULT_RANK, penalty) for penalty in GAIN_REGS]
    penalties = F.array(*[F.lit(x) for x in GAIN_REGS])
    error = lambda guess: F.sqrt(F.avg(F.pow(F.col("rating") - guess, 2)))

    def measure(basis: str, train: DataFrame) -> DataFrame:
        bias = biases.fit_biases(train, lam=models.LAM, store=workspace.store)
        left = bias.predict(train, cold="zero").withColumn("residual", F.col("rating") - F.col("prediction"))
        vectors = workspace.store(fit_vectors(left, "residual", shapes), "gain_factors")
        scored = workspace.store(bias.predict(test, cold="zero").select("user_id", "movie_id", "rating", "prediction"), "gain_bias")
        every = scored.withColumn("model", F.explode(F.sequence(F.lit(0), F.lit(len(shapes) - 1))))
        hybrid = F.col("prediction") + F.coalesce("added", F.lit(0.0))
        return (
            factors.predict_pairs(every, vectors, "added", by=["model"])
            .groupBy("model")
            .agg(F.count("*").alias("n"), error(F.col("prediction")).alias("rmse_bias"), error(hybrid).alias("rmse_hybrid"))
            .select(F.lit(basis).alias("basis"), penalties[F.col("model")].alias("penalty"), "n", "rmse_bias", "rmse_hybrid")
            .withColumn("gain", F.col("rmse_bias") - F.col("rmse_hybrid"))
        )

    def build() -> DataFrame:
        train = models.train_rows(spark, folder)
        return measure("all", train).unionByName(measure("on_scale", train.where(on_scale)))

    return workspace.materialize(spark, "factorization_gain", {"folder": folder}, build)


def recommender(rows: DataFrame, catalog: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Fit the bias model and factorization of ``rows``, which carry the effect keys.

    Returns users (``user_id, bias, factors``) and the catalog's movies with
    ratings (``movie_id, bias, factors``); the mean is part of the movies' bias.
    """
    bias = biases.fit_biases(rows, lam=models.LAM, store=workspace.store)
    left = bias.predict(rows, cold="zero").withColumn("residual", F.col("rating") - F.col("prediction"))
    vectors = workspace.store(fit_vectors(left, "residual", [factors.Shape(DEFAULT_RANK, RECOMMEND_REG)]), "recommend_factors")
    side = lambda name: vectors.where(F.col("side") == name).select(F.col("id").alias(f"{name}_id"), "factors")
    blank = catalog.select(F.lit(None).cast("long").alias("user_id"), "movie_id", F.lit(0).cast("long").alias("rated_epoch"))
    movies = bias.predict(biases.with_model_keys(blank, catalog), cold="zero", prediction="bias").join(side("movie"), "movie_id")
    users = side("user").join(bias.tables["user"].select("user_id", F.col("b")[0].alias("bias")), "user_id")
    return users, movies


def recommend_movies(spark: SparkSession, folder: str) -> DataFrame:
    """Ten unseen movies for every user, by the bias model and factorization of all current ratings on the scale."""
    catalog = tables.movies(spark, folder)

    def build() -> DataFrame:
        rows = biases.with_model_keys(data.current_ratings(spark, folder).where(F.col("rating").between(*SCALE)), catalog)
        rows = workspace.store(rows, "recommend_ratings")
        if rows.isEmpty():
            return spark.createDataFrame([], "user_id long, position int, movie_id long, title string, bias_prediction double, prediction double")
        users, movies = recommender(rows, catalog)
        seen = tables.rating_log(spark, folder).groupBy("user_id").agg(F.collect_set("movie_id").alias("seen"))
        best = recommend.best_unseen(users.join(seen, "user_id"), movies)
        titled = best.join(catalog.select("movie_id", "title"), "movie_id")
        return titled.select("user_id", "position", "movie_id", "title", "bias_prediction", "prediction")

    return workspace.materialize(spark, "recommended_movies", {"folder": folder}, build)


def evaluate_recommendations(spark: SparkSession, folder: str) -> DataFrame:
    """How well ten unseen movies per user match what users liked in the test rows: popularity, bias model, and both models combined."""
    catalog = tables.movies(spark, folder)

    def build() -> DataFrame:
        train = models.train_rows(spark, folder)
        rows = workspace.store(train.where(F.col("rating").between(*SCALE)), "evaluation_ratings")
        liked = models.test_rows(spark, folder).where("rating between 4 and 5").select("user_id", "movie_id").distinct()
        if rows.isEmpty():
            return recommend.list_quality(liked.limit(0).withColumns({"method": F.lit(""), "position": F.lit(1)}), liked.limit(0), 0)
        users, movies = recommender(rows, catalog)
        movies = workspace.store(movies.join(rows.groupBy("movie_id").agg(F.count("*").cast("double").alias("popularity")), "movie_id"), "known_movies")
        liked = liked.join(movies, "movie_id", "left_semi").join(train, ["user_id", "movie_id"], "left_anti")
        liked = workspace.store(liked, "liked_movies")
        seen = train.join(liked, "user_id", "left_semi").groupBy("user_id").agg(F.collect_set("movie_id").alias("seen"))
        no_vector = F.array_repeat(F.lit(0.0).cast("float"), DEFAULT_RANK)
        users = seen.join(users, "user_id", "left").select("user_id", "seen", F.coalesce("bias", F.lit(0.0)).alias("bias"), F.coalesce("factors", no_vector).alias("factors"))
        users = workspace.store(users, "evaluated_users")
        blank = lambda side: side.withColumn("factors", F.array().cast("array<float>"))
        by_count = movies.withColumn("bias", F.col("popularity"))
        ways = {
            "popular": (blank(users).withColumn("bias", F.lit(0.0)), blank(by_count)),
            "bias": (blank(users), blank(movies)),
            "combined": (users, movies),
        }
        lists = [recommend.best_unseen(*way, decimals=9).withColumn("method", F.lit(name)) for name, way in ways.items()]
        return recommend.list_quality(workspace.store(reduce(DataFrame.unionByName, lists), "evaluated_lists"), liked, movies.count())

    return workspace.materialize(spark, "recommendation_quality", {"folder": folder}, build)


def neighbour_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Test ratings predicted by the bias model and corrected by the user's ratings of similar movies; reports both errors."""

    def build() -> DataFrame:
        on_scale = F.col("rating").between(*SCALE)
        train, test = models.train_rows(spark, folder).where(on_scale), models.test_rows(spark, folder).where(on_scale)
        if train.isEmpty():
            return spark.createDataFrame([], "user_id long, movie_id long, rating double, rated_epoch long, n_neighbours long, bias_prediction double, prediction double")
        bias = biases.fit_biases(train, lam=models.LAM, store=workspace.store)
        cells = bias.predict(train, cold="zero").groupBy("user_id", "movie_id").agg(F.avg(F.col("rating") - F.col("prediction")).alias("value"))
        cells = workspace.store(cells, "residual_cells")
        cells = cells.join(cells.groupBy("user_id").agg(F.count("*").alias("rated")), "user_id")
        pairs = workspace.store(similarity.movie_pairs(cells, LEAST_COMMON_USERS), "residual_similarity")
        scored = bias.predict(test, cold="zero", prediction="bias_prediction")
        found = neighbours.corrected(scored, neighbours.neighbour_sums(test, cells, pairs))
        return found.select("user_id", "movie_id", "rating", "rated_epoch", "n_neighbours", "bias_prediction", "prediction")

    found = workspace.materialize(spark, "neighbour_predictions", {"folder": folder}, build)
    error = lambda guess: F.sqrt(F.avg(F.pow(F.col("rating") - F.col(guess), 2)))
    both = found.agg(error("bias_prediction").alias("bias"), error("prediction").alias("corrected")).first()
    log.warning("test rmse: %s by the bias model, %s with similar movies", both.bias, both.corrected)
    return found


def fit_factors_raw(spark: SparkSession, folder: str) -> DataFrame:
    """Vectors fitted to the training ratings themselves, scored alone on the test rows it can predict."""
    train = splits.train(spark, folder)
    test = splits.test(spark, folder)
    vectors = workspace.store(fit_vectors(train, "rating", [factors.Shape(DEFAULT_RANK, DEFAULT_REG)]), "raw_factors")
    scored = factors.predict_pairs(test, vectors, "prediction")
    return scored.agg(
        F.sqrt(F.avg(F.pow(F.col("rating") - F.col("prediction"), 2))).alias("rmse"),
        F.count(F.col("prediction")).alias("n_scored"),
        F.count(F.lit(1)).alias("n"),
    ).select(F.lit("test").alias("split"), "rmse", "n_scored", "n")


def prediction_file_roundtrip(spark: SparkSession, folder: str) -> DataFrame:
    """Write the hybrid predictions with their row identity as Parquet and read them back."""
    rows = factors.number_repeats(hybrid_rows(spark, folder), IDENTITY, "prediction")
    path = workspace.written(spark, "prediction_files", {"folder": folder}, rows.write.parquet)
    return spark.read.parquet(path).select(*IDENTITY, F.col("occurrence").cast("int"), "prediction")


def hybrid_factorization_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per split: the bias model's RMSE, the hybrid's RMSE, the gain, and the chosen rank and penalty."""
    rank, reg = chosen(spark, folder)
    best_cv = min(g[2] for g in tuning(spark, folder))
    bias = models.evaluate_holdout(spark, folder).select("split", F.col("rmse").alias("bias_rmse"), "n")
    hybrid = evaluate_hybrid(spark, folder).select("split", F.col("rmse").alias("hybrid_rmse"), "n_no_factors")
    return bias.join(hybrid, "split").select(
        "split",
        "n",
        "bias_rmse",
        "hybrid_rmse",
        (F.col("bias_rmse") - F.col("hybrid_rmse")).alias("gain"),
        "n_no_factors",
        F.lit(rank).alias("rank"),
        F.lit(reg).alias("reg_param"),
        F.lit(best_cv).alias("cv_rmse"),
    )
