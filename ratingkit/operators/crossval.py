"""Cross-validation of the regularized bias model over a grid of penalties.

What a movie's effect needs is its number of ratings and their sum, for every
penalty alike.  One pass adds these up for all folds: a fold trains on all rows
but its own, so its totals are differences.  The ratings are stored once, with each
user's together, and every fold reads them where they lie: its movies' totals are sent
to the tasks, the users' effects for all penalties are worked out there and never
leave them.  Only sums per genres do, which hold all that the genres' effects and the
errors need.  Catalogs too large to send are joined instead, which shuffles a fold's
rows in groups of users.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratingkit.operators.biases import Store, _keep
from ratingkit.operators.splits import role_in

#: About how many rows of whole users are worked on together.
GROUP_ROWS = 100_000
#: Movies whose totals are sent to every task; with more, they are joined.
MOST_MOVIES = 5_000_000
SUMS = "genres string, test boolean, n long, x array<double>, xx array<double>"


def penalty_grid(start: float = 2.0, stop: float = 14.0, step: float = 0.25) -> list[float]:
    """Inclusive grid ``start, start + step, ..., stop``."""
    n = int(round((stop - start) / step)) + 1
    return [start + i * step for i in range(n)]


def movie_totals(base: DataFrame, k: int) -> DataFrame:
    """Per movie, the number and the sum of the ratings that each of ``k`` folds trains on, as arrays."""
    trains = [role_in(F.lit(fold)) == "train" for fold in range(k)]
    return base.groupBy("movie_id").agg(
        F.array(*(F.count_if(own) for own in trains)).alias("counts"), F.array(*(F.sum(F.when(own, F.col("rating")).otherwise(0.0)) for own in trains)).alias("sums")
    )


def by_user(folded: DataFrame) -> DataFrame:
    """Each user's ``cells`` (movie, rating and fold), and whether they are ``alone`` in one fold."""
    alone = F.col("user_id").isNull() | (F.min("fold") == F.max("fold"))
    rows = folded.select("user_id", "movie_id", "rating", "fold").repartition("user_id")
    return rows.groupBy("user_id").agg(F.collect_list(F.struct("movie_id", "rating", "fold")).alias("cells"), alone.alias("alone"))


def totals_by_user(users: DataFrame, k: int) -> DataFrame:
    """``movie_totals`` of the result of ``by_user``, and whether the movie's ratings are ``single``, all in one fold."""
    rows = users.select("alone", F.inline("cells"))
    trains = [(F.col("fold") != fold) | F.col("alone") for fold in range(k)]
    single = F.col("movie_id").isNull() | (F.min("fold") == F.max("fold"))
    every = lambda whole, parts: F.when(single, F.array_repeat(whole, k)).otherwise(F.array(*parts))
    return rows.groupBy("movie_id").agg(
        every(F.count("*"), [F.count_if(own) for own in trains]).alias("counts"),
        every(F.sum("rating"), [F.sum(F.when(own, F.col("rating")).otherwise(0.0)) for own in trains]).alias("sums"),
        single.alias("single"),
    )


def genres_sums(user: np.ndarray, genres: pa.DictionaryArray, test: np.ndarray, e: np.ndarray, m: np.ndarray, s: np.ndarray, lams: Sequence[float]) -> pa.Table:
    """Fit the effects of some users and add up what these leave of their ratings.

    ``m`` and ``s`` are the number and sum of the movie's training ratings.  For every
    genres value, training and test rows apart: the number of rows, and per penalty the
    sum ``x`` of the rests and, for test rows, ``xx`` of their squares.  Users without
    training rows are left out.
    """
    size = int(user.max(initial=-1)) + 1
    trained = np.bincount(user[~test], minlength=size)
    places, codes = len(genres.dictionary), genres.indices.to_numpy()
    sides = []
    for side in (~test, test & (trained[user] > 0)):
        sides.append([column[side] for column in (user, codes, e, m, s)])
    n = np.concatenate([np.bincount(side[1], minlength=places) for side in sides])
    x, xx = np.zeros((2 * places, len(lams))), np.zeros((2 * places, len(lams)))
    for j, lam in enumerate(lams):
        for at, (own, place, e, m, s) in enumerate(sides):
            rest = e - s / (m + lam)
            if at == 0:
                effect = np.bincount(own, rest, size) / (np.maximum(trained, 1) + lam)
            rest -= effect[own]
            x[at * places : (at + 1) * places, j] = np.bincount(place, rest, places)
        xx[places:, j] = np.bincount(place, rest * rest, places)
    found = np.flatnonzero(n)
    lists = lambda sums: pa.array(list(sums[found]), pa.list_(pa.float64()))
    named = genres.dictionary.take(pa.array(found % max(1, places))).cast(pa.string())
    return pa.table({"genres": named, "test": found >= places, "n": n[found], "x": lists(x), "xx": lists(xx)})


def cross_validate_users(users: DataFrame, totals: DataFrame, lams: Sequence[float], fold: int, store: Store = _keep) -> DataFrame:
    """``cross_validate`` on the stored result of ``by_user``; ``totals`` are those by user, with the movies' ``genres``."""
    mu, _ = mean_of(totals, fold)
    m = F.col("counts")[fold]
    movies = totals.where("movie_id IS NOT NULL").select("movie_id", "genres", "single", m.cast("double").alias("m"), (F.col("sums")[fold] - mu * m).alias("s"))
    movies = movies.orderBy("movie_id").toArrow().combine_chunks()
    names = movies.column("genres").combine_chunks().dictionary_encode(null_encoding="encode")
    state = users.sparkSession.sparkContext.broadcast((*(movies.column(c).to_numpy() for c in ("movie_id", "single", "m", "s")), names.indices.to_numpy(), names.dictionary))

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, single, m, s, genres, names = state.value
        for batch in batches:
            lists = batch.column("cells")
            movie, rating, held = lists.flatten().flatten()
            known = movie.is_valid().to_numpy(zero_copy_only=False)
            user = np.repeat(np.arange(len(lists)), np.diff(lists.offsets.to_numpy()))[known]
            at = np.searchsorted(ids, movie.drop_null().to_numpy())
            test = (held.to_numpy()[known] == fold) & ~batch.column("alone").to_numpy(zero_copy_only=False)[user] & ~single[at]
            own = pa.DictionaryArray.from_arrays(pa.array(genres[at]), names)
            yield from genres_sums(user, own, test, rating.to_numpy()[known] - mu, m[at], s[at], lams).to_batches()

    return errors(users.where("user_id IS NOT NULL").select("cells", "alone").mapInArrow(add_up, SUMS), lams, fold, store)


def mean_of(totals: DataFrame, fold: int) -> tuple[float, int]:
    """The mean and the number of the ratings that ``fold`` trains on."""
    whole = totals.agg(F.sum(F.col("sums")[fold]).alias("total"), F.sum(F.col("counts")[fold]).alias("n")).first()
    return (whole["total"] / whole["n"], whole["n"]) if whole["n"] else (0.0, 0)


def cross_validate(base: DataFrame, totals: DataFrame, lams: Sequence[float], fold: int, store: Store = _keep) -> DataFrame:
    """RMSE of each penalty on the fold's test rows; a genres group unseen in training counts 0.

    ``base`` holds the training rows with ``fold``, ``cold`` and the effect keys,
    ``totals`` is the stored result of ``movie_totals``.
    """
    mu, n = mean_of(totals, fold)
    # What differs between folds comes from this table, so Spark generates and compiles the code for all penalties only once.
    m = F.col("counts")[fold]
    movies = totals.select("movie_id", F.lit(fold).alias("held"), F.lit(mu).alias("mu"), m.alias("m"), (F.col("sums")[fold] - mu * m).alias("s"))
    rows = base.join(store(movies, "cv_movies"), "movie_id").where("user_id IS NOT NULL")
    group = F.pmod(F.xxhash64("user_id"), F.lit(n // GROUP_ROWS + 1)).alias("part")
    rows = rows.select(group, "user_id", "genres", (F.col("rating") - F.col("mu")).alias("e"), "m", "s", (role_in(F.col("held")) == "test").alias("test"))

    def add_up(table: pa.Table) -> pa.Table:
        _, user = np.unique(table.column("user_id").to_numpy(), return_inverse=True)
        genres = table.column("genres").combine_chunks().dictionary_encode(null_encoding="encode")
        return genres_sums(user, genres, *(table.column(name).to_numpy() for name in ("test", "e", "m", "s")), lams)

    return errors(rows.groupBy("part").applyInArrow(add_up, SUMS), lams, fold, store)


def errors(parts: DataFrame, lams: Sequence[float], fold: int, store: Store) -> DataFrame:
    """Fit the genres' effects to the sums of all users and give each penalty's RMSE on the test rows."""
    every = lambda term: F.expr(f"array({', '.join(term(j, float(lam)) for j, lam in enumerate(lams))})")  # one SQL text: quick to build
    sums = parts.groupBy("genres", "test").agg(
        F.sum("n").alias("n"), every(lambda j, lam: f"sum(x[{j}])").alias("x"), every(lambda j, lam: f"sum(xx[{j}])").alias("xx")
    )
    sums = store(sums, "cv_genres")
    genres = sums.where("NOT test").select(F.col("genres").alias("named"), every(lambda j, lam: f"x[{j}] / (n + {lam}D)").alias("b"))
    scored = sums.where("test").join(genres, F.col("genres").eqNullSafe(F.col("named")), "left")
    b = lambda j: f"coalesce(b[{j}], 0D)"
    squares = every(lambda j, lam: f"sum(xx[{j}] - 2 * {b(j)} * x[{j}] + n * {b(j)} * {b(j)}) / sum(n)")
    found = scored.agg(F.sum("n").alias("n"), squares.alias("squares")).where("n > 0")
    return found.select(F.lit(fold).alias("cv_fold"), F.posexplode("squares").alias("j", "square"), "n").select(
        "cv_fold", F.get(F.lit(list(lams)), F.col("j")).alias("lam"), F.sqrt("square").alias("rmse"), "n"
    )


def select_penalty(cv: DataFrame) -> DataFrame:
    """Plain mean of the fold RMSEs per penalty; the smallest mean wins, ties to the smaller penalty."""
    means = cv.groupBy("lam").agg(F.avg("rmse").alias("mean_rmse"))
    best_lam = means.agg(F.min(F.struct("mean_rmse", "lam"))["lam"]).scalar()
    return means.select("lam", "mean_rmse", (F.col("lam") == best_lam).alias("is_best"))
