"""Repeatable, exactly sized splits stratified by rating.

A numeric rating is cut at its distinct quartiles into at most four strata.
Inside a stratum every row gets a rank from 0 by the MD5 of
``'<purpose>:<seed>:<user_id>:<movie_id>'`` (ties by rated_epoch, rating,
ingested_at), and a row is held when ``rank < p * stratum size``, compared in
exact rational arithmetic.  The rank does not depend on how the input is
partitioned, so a rerun gives identical sides.

Ranking a whole stratum in one window would put a quarter of the data in one
task.  Instead the rows are spread over hash buckets (the first hex digits of
the MD5, which is also the first sort key): a small table of per-bucket counts
turns into offsets, and ``row_number`` runs inside each (stratum, bucket).
The offsets table has at most 4 x 16^digits rows, a fixed bound, so it is
broadcast.  To tell which rows are held, only the one bucket of each stratum in
which the limit falls is ranked; all other rows stay where they are.
"""

from __future__ import annotations

import logging
from collections.abc import Callable
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

log = logging.getLogger("ratingkit.splits")

Store = Callable[[DataFrame, str], DataFrame]

ORDER_TIES = ("rated_epoch", "rating", "ingested_at")


def _keep(df: DataFrame, name: str) -> DataFrame:
    return df


def rating_cuts(rows: DataFrame) -> list[float]:
    """The distinct quartiles (linear interpolation) that lie above the minimum rating."""
    r = rows.agg(
        F.min("rating").alias("lo"),
        F.percentile("rating", F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75))).alias("q"),
    ).first()
    if r is None or r["lo"] is None:
        return []
    return sorted({q for q in r["q"] if q > r["lo"]})


def stratum_of(rating: Column, cuts: list[float]) -> Column:
    """Number of cuts strictly below the rating, 0-3."""
    expr = F.lit(0)
    for q in cuts:
        expr = expr + F.when(rating > F.lit(q), 1).otherwise(0)
    return expr.cast("int")


def hash_key(purpose: str, seed: int) -> Column:
    return F.md5(
        F.concat_ws(":", F.lit(purpose), F.lit(str(seed)), F.col("user_id").cast("string"), F.col("movie_id").cast("string"))
    )


def bucketed(rows: DataFrame, purpose: str, seed: int, digits: int) -> DataFrame:
    """Add ``stratum`` and ``_b``, the bucket of the row's hash."""
    cuts = rating_cuts(rows)
    bucket = F.conv(F.substring(hash_key(purpose, seed), 1, digits), 16, 10).cast("int")
    return rows.drop("stratum").withColumns({"stratum": stratum_of(F.col("rating"), cuts), "_b": bucket})


def bucket_offsets(keyed: DataFrame) -> DataFrame:
    """Per stratum and bucket, the number of rows in earlier buckets ``_off`` and the ``stratum_size``."""
    counts = keyed.groupBy("stratum", "_b").agg(F.count(F.lit(1)).alias("_c"))
    running = Window.partitionBy("stratum").orderBy("_b").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return counts.select(
        "stratum",
        "_b",
        (F.sum("_c").over(running) - F.col("_c")).alias("_off"),
        F.sum("_c").over(Window.partitionBy("stratum")).alias("stratum_size"),
    )


def rank_in_buckets(keyed: DataFrame, offsets: DataFrame, purpose: str, seed: int) -> DataFrame:
    """Add ``rank`` and ``stratum_size`` to the rows of the buckets in ``offsets``."""
    # The hash is as long as the rest of the row, so it is worked out again where the bucket is sorted instead of being shuffled.
    gathered = keyed.repartition("stratum", "_b").withColumn("_h", hash_key(purpose, seed))
    inside = Window.partitionBy("stratum", "_b").orderBy("_h", *ORDER_TIES)
    ranked = gathered.join(F.broadcast(offsets), ["stratum", "_b"])
    return ranked.withColumn("rank", F.col("_off") + F.row_number().over(inside) - 1).drop("_h", "_off")


def stratified_rank(rows: DataFrame, purpose: str, seed: int, bucket_digits: int = 4) -> DataFrame:
    """Add ``stratum``, ``rank`` (from 0 inside the stratum) and ``stratum_size``."""
    keyed = bucketed(rows, purpose, seed, bucket_digits)
    ranked = rank_in_buckets(keyed, bucket_offsets(keyed), purpose, seed)
    return ranked.select(*rows.columns, *([] if "stratum" in rows.columns else ["stratum"]), "rank", "stratum_size")


def held_flag(p: float | Fraction, rank: str = "rank") -> Column:
    """``rank < p * stratum_size`` in exact arithmetic."""
    frac = Fraction(str(p)) if isinstance(p, float) else Fraction(p)
    return F.col(rank) * F.lit(frac.denominator) < F.col("stratum_size") * F.lit(frac.numerator)


def stratified_flag(rows: DataFrame, p: float, seed: int, purpose: str, bucket_digits: int = 4) -> DataFrame:
    """Every row with its ``stratum`` and ``held`` flag; ceil(p * size) rows of each stratum are held."""
    keyed = bucketed(rows, purpose, seed, bucket_digits)
    begun = bucket_offsets(keyed).where(held_flag(p, "_off"))
    last = begun.groupBy("stratum").agg(F.max_by(F.struct("_b", "_off", "stratum_size"), "_b").alias("last")).select("stratum", "last.*").collect()
    edge = F.lit(None).cast("int")
    for row in last:
        edge = F.when(F.col("stratum") == row["stratum"], row["_b"]).otherwise(edge)
    columns = [*(c for c in rows.columns if c != "stratum"), "stratum"]
    clear = keyed.where(~F.col("_b").eqNullSafe(edge)).select(*columns, F.coalesce(F.col("_b") < edge, F.lit(False)).alias("held"))
    if not last:
        return clear
    offsets = rows.sparkSession.createDataFrame(last, "stratum int, _b int, _off long, stratum_size long")
    ranked = rank_in_buckets(keyed.where(F.col("_b") == edge), offsets, purpose, seed)
    return clear.unionByName(ranked.select(*columns, held_flag(p).alias("held")))


def _warm_flags(held: DataFrame, kept: DataFrame) -> DataFrame:
    """Mark held rows whose user and whose movie both occur among the kept rows."""
    users = kept.select("user_id").distinct().withColumn("_uw", F.lit(True))
    movies = kept.select("movie_id").distinct().withColumn("_mw", F.lit(True))
    flagged = held.join(users, "user_id", "left").join(movies, "movie_id", "left")
    return flagged.withColumn("warm", F.coalesce(F.col("_uw") & F.col("_mw"), F.lit(False))).drop("_uw", "_mw")


def holdout_split(
    rows: DataFrame, p: float = 0.1, seed: int = 1, purpose: str = "holdout", store: Store = _keep
) -> tuple[DataFrame, DataFrame]:
    """The rows of dev, and the held rows with their ``split``.

    Held rows are 'validation'; those with a user or movie unseen in dev move back to 'dev', marked ``moved``.
    Only the rows of dev are stored on the way, so a caller that keeps them has them written once.
    """
    flagged = stratified_flag(rows, p, seed, purpose).drop("stratum")
    kept = store(flagged.where(~F.col("held")).drop("held"), "dev")
    checked = _warm_flags(flagged.where("held"), kept)
    moved = F.when(F.col("warm"), F.lit("validation")).otherwise(F.lit("dev"))
    return kept, checked.select(*rows.columns, moved.alias("split"), (~F.col("warm")).alias("moved"))


def train_test_split(
    rows: DataFrame, p: float = 0.2, seed: int = 1, purpose: str = "test", store: Store = _keep
) -> tuple[DataFrame, DataFrame]:
    """The rows of train, which are stored, and the held rows as 'test', or 'dropped' where the user or movie is unseen in train."""
    flagged = stratified_flag(rows, p, seed, purpose).drop("stratum")
    kept = store(flagged.where(~F.col("held")).drop("held"), "train")
    checked = _warm_flags(flagged.where("held"), kept)
    return kept, checked.select(*rows.columns, F.when(F.col("warm"), F.lit("test")).otherwise(F.lit("dropped")).alias("split"))


def stratified_folds(rows: DataFrame, k: int = 5, seed: int = 1, purpose: str = "fold") -> DataFrame:
    """Balanced folds: within each stratum, fold = rank mod k."""
    ranked = stratified_rank(rows, purpose, seed)
    return ranked.withColumn("fold", (F.col("rank") % k).cast("int")).drop("rank", "stratum_size", "stratum")


def fold_cold_flags(folded: DataFrame, store: Store = _keep) -> DataFrame:
    """Add ``cold``: the row's user or movie has no row in any other fold.

    Such a row would be a test row whose user or movie is missing from that
    fold's training side, so it trains in every fold instead.  Per-user and
    per-movie fold ranges are aggregates joined back, not windows, so a bulk
    account does not put all its rows in one task.  The movies' ranges are stored,
    so that their size is known and the rows are shuffled for the users only.
    """
    users = folded.groupBy("user_id").agg((F.min("fold") == F.max("fold")).alias("_uc"))
    movies = store(folded.groupBy("movie_id").agg((F.min("fold") == F.max("fold")).alias("_mc")), "movie_folds")
    return (
        folded.join(users, "user_id", "left")
        .join(movies, "movie_id", "left")
        .withColumn("cold", F.col("_uc") | F.col("_mc"))
        .drop("_uc", "_mc")
    )


def role_in(cv_fold: Column) -> Column:
    """'test' for the fold's own warm rows, 'train' otherwise."""
    return F.when((F.col("fold") == cv_fold) & ~F.col("cold"), F.lit("test")).otherwise(F.lit("train"))


def repair_folds(folded_with_cold: DataFrame, k: int = 5) -> DataFrame:
    """One row per input row and cross-validation fold, with its role in that fold."""
    cols = [c for c in folded_with_cold.columns if c != "cold"]
    exploded = folded_with_cold.withColumn("cv_fold", F.explode(F.sequence(F.lit(0), F.lit(k - 1))))
    return exploded.select(*cols, "cv_fold", role_in(F.col("cv_fold")).alias("role"))
