"""Back-test the regularized bias model through time, all years in one pass of fits.

For every year the model is fitted on all earlier ratings.  These training sets
grow by one year at a time, so their totals are running sums: a movie's effect
before any year follows from its rating sums per year, a user's from one sum per
later year.  Effects of all years travel as one array per movie and user, and the
ratings are read three times in all, however many years there are.  No rating is
scored by itself: with the squared errors before the genre effect added up per
genres string and year, the last effect only shifts known sums.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

Store = Callable[[DataFrame, str], DataFrame]


def shrunk(total: Column, n: Column, lam: float) -> Column:
    """The effect of a key from its summed deviations; null without rows."""
    return F.when(n > 0, total / (n + F.lit(float(lam))))


def yearly_backtest(rows: DataFrame, lam: float, store: Store) -> DataFrame:
    """Error of the model of all earlier years on each year's ratings.

    ``rows`` has ``user_id``, ``movie_id``, ``genres`` (null is a key of its own),
    ``rating`` and ``year``.  The first year is only trained on.  A user, movie
    or genres string without earlier ratings has no effect.

    Returns one row per later year: ``year``, ``n_train``, ``n``, ``n_new_user``,
    ``n_new_movie``, ``rmse``, and ``rmse_mean`` if only the mean is predicted.
    """
    rows = rows.select("user_id", "movie_id", "genres", "year", F.col("rating").cast("double").alias("rating"))
    per_movie = store(rows.groupBy("movie_id", "year").agg(F.count("*").alias("n"), F.sum("rating").alias("total")), "movie_years")
    every = per_movie.groupBy("year").agg(F.sum("n").alias("n"), F.sum("total").alias("total")).orderBy("year").collect()
    years, means, n, total = [row["year"] for row in every][1:], [], 0, 0.0
    for row in every[:-1]:
        n, total = n + row["n"], total + row["total"]
        means.append(total / n)
    if not years:
        return rows.sparkSession.createDataFrame(
            [], "year int, n_train long, n long, n_new_user long, n_new_movie long, rmse double, rmse_mean double"
        )

    before = [F.col("year") < year for year in years]
    sums = lambda value: [F.sum(F.when(early, value(k))) for k, early in enumerate(before)]
    own = F.array_position(F.lit(years), F.col("year")).cast("int") - 1  # -1 in the first year, which has no model
    at_own = lambda effects: F.get(effects, F.when(own >= 0, own))

    movies = per_movie.groupBy("movie_id").agg(
        F.array(*(shrunk(x, m, lam) for x, m in zip(sums(lambda k: F.col("total") - means[k] * F.col("n")), sums(lambda k: F.col("n"))))).alias("movie")
    )
    rated = rows.join(store(movies, "movie_effects_by_year"), "movie_id")
    left = lambda k: F.col("rating") - means[k] - F.col("movie")[k]
    counts = [F.count_if(early) for early in before]
    users = rated.groupBy("user_id").agg(F.array(*(shrunk(x, m, lam) for x, m in zip(sums(left), counts))).alias("user"))
    rated = rated.join(store(users, "user_effects_by_year"), "user_id")

    mean = F.get(F.lit(means), F.when(own >= 0, own))
    error = F.col("rating") - mean - F.coalesce(at_own(F.col("movie")), F.lit(0.0)) - F.coalesce(at_own(F.col("user")), F.lit(0.0))
    cells = rated.groupBy("genres", "year").agg(
        F.count("*").alias("n"),
        F.array(*sums(lambda k: left(k) - F.col("user")[k])).alias("later"),
        F.sum(error).alias("error"),
        F.sum(error * error).alias("squares"),
        F.sum(F.pow(F.col("rating") - mean, 2)).alias("mean_squares"),
        F.count_if(at_own(F.col("user")).isNull()).alias("n_new_user"),
        F.count_if(at_own(F.col("movie")).isNull()).alias("n_new_movie"),
    )
    cells = store(cells, "genre_years")
    later = lambda k: F.col("later")[k]
    known = [F.sum(F.when(early, F.col("n"))) for early in before]
    genres = cells.groupBy(F.col("genres").alias("named")).agg(F.array(*(shrunk(x, m, lam) for x, m in zip(sums(later), known))).alias("genre"))
    shift = F.coalesce(at_own(F.col("genre")), F.lit(0.0))
    squares = F.col("squares") - 2 * shift * F.col("error") + F.col("n") * shift * shift
    scored = cells.join(genres, F.col("genres").eqNullSafe(F.col("named"))).groupBy("year").agg(
        *(F.sum(c).alias(c) for c in ("n", "n_new_user", "n_new_movie", "mean_squares")), F.sum(squares).alias("squares")
    )
    earlier = Window.partitionBy(F.lit(0)).orderBy("year").rowsBetween(Window.unboundedPreceding, -1)  # one row per year
    return (
        scored.withColumn("n_train", F.sum("n").over(earlier))
        .where("n_train is not null")
        .select(
            "year", "n_train", "n", "n_new_user", "n_new_movie",
            F.sqrt(F.col("squares") / F.col("n")).alias("rmse"), F.sqrt(F.col("mean_squares") / F.col("n")).alias("rmse_mean"),
        )
    )
