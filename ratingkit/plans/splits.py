"""Split jobs: the validation holdout, the train/test split and the cross-validation folds.

The three splits chain: dev/validation from the usable log, train/test from
dev, folds from train.  Each side is written once per application (partitioned
by its label, so reading one side prunes the other) and every later job reads
it back.
"""

from __future__ import annotations

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratingkit import workspace
from ratingkit.operators import explore, splits
from ratingkit.sources import tables

log = logging.getLogger("ratingkit.splits")

HOLDOUT = {"p": 0.1, "seed": 1, "purpose": "holdout"}
TEST = {"p": 0.2, "seed": 1, "purpose": "test"}
FOLDS = {"k": 5, "seed": 1, "purpose": "fold"}


def stratified_split(spark: SparkSession, folder: str) -> DataFrame:
    """Usable rows with their rating stratum and a 10% held flag, before any repair."""
    return splits.stratified_flag(tables.usable_ratings(spark, folder), **HOLDOUT)


def _written_sides(spark: SparkSession, name: str, params: dict, kept_part: str, build: Callable[[splits.Store], tuple[DataFrame, DataFrame]]) -> DataFrame:
    """Write both parts of a split into one table: first the kept rows as its part ``kept_part``, then the held ones beside them."""

    def write(path: str) -> None:
        def keep(rows: DataFrame, _: str) -> DataFrame:
            rows.write.parquet(f"{path}/{kept_part}")
            return spark.read.schema(rows.schema).parquet(f"{path}/{kept_part}")

        _, held = build(keep)
        held.write.mode("append").partitionBy(*[part.split("=")[0] for part in kept_part.split("/")]).parquet(path)

    return spark.read.parquet(workspace.written(spark, name, params, write))


def _holdout(spark: SparkSession, folder: str) -> DataFrame:
    rows = tables.usable_ratings(spark, folder)
    return _written_sides(
        spark, "holdout", {"folder": folder, **HOLDOUT}, "split=dev/moved=false", lambda keep: splits.holdout_split(rows, store=keep, **HOLDOUT)
    )


def holdout(spark: SparkSession, folder: str) -> DataFrame:
    """Usable rows labelled 'dev' or 'validation' (cold held rows moved back to dev)."""
    return _holdout(spark, folder).select(*tables.RATING_COLUMNS, "split")


def holdout_split(spark: SparkSession, folder: str) -> DataFrame:
    """The holdout; reports how many held rows moved back to dev."""
    log.warning("holdout: %d held rows moved back to dev", _holdout(spark, folder).where("cast(moved as boolean)").count())
    return holdout(spark, folder)


def dev(spark: SparkSession, folder: str) -> DataFrame:
    return holdout(spark, folder).where(F.col("split") == "dev").drop("split")


def validation(spark: SparkSession, folder: str) -> DataFrame:
    return holdout(spark, folder).where(F.col("split") == "validation").drop("split")


def holdout_yearly_report(spark: SparkSession, folder: str) -> DataFrame:
    """Yearly rounded mean against the overall mean over the dev side, written as a report table."""
    rows = dev(spark, folder)
    return workspace.materialize(
        spark, "holdout_yearly_report", {"folder": folder, **HOLDOUT}, lambda: explore.yearly_spread(rows)
    )


def _train_test(spark: SparkSession, folder: str) -> DataFrame:
    rows = dev(spark, folder)
    return _written_sides(
        spark, "train_test", {"folder": folder, **TEST}, "split=train", lambda keep: splits.train_test_split(rows, store=keep, **TEST)
    )


def train_test(spark: SparkSession, folder: str) -> DataFrame:
    """Dev rows labelled 'train' or 'test'; cold test rows are left out."""
    return _train_test(spark, folder).where("split != 'dropped'").select(*tables.RATING_COLUMNS, "split")


def train_test_split(spark: SparkSession, folder: str) -> DataFrame:
    """The train and test rows; reports how many cold test rows were dropped."""
    log.warning("train/test: %d cold test rows dropped", _train_test(spark, folder).where("split = 'dropped'").count())
    return train_test(spark, folder)


def train(spark: SparkSession, folder: str) -> DataFrame:
    return train_test(spark, folder).where(F.col("split") == "train").drop("split")


def test(spark: SparkSession, folder: str) -> DataFrame:
    return train_test(spark, folder).where(F.col("split") == "test").drop("split")


def folded(spark: SparkSession, folder: str) -> DataFrame:
    """Train rows with their fold, stored, so the rows are ranked once."""
    rows = train(spark, folder)
    return workspace.materialize(spark, "folds", {"folder": folder, **FOLDS}, lambda: splits.stratified_folds(rows, **FOLDS))


def stratified_folds(spark: SparkSession, folder: str) -> DataFrame:
    return folded(spark, folder).select(*tables.RATING_COLUMNS, "fold")


def repair_folds(spark: SparkSession, folder: str) -> DataFrame:
    """Every train row and fold with the row's role there."""
    flagged = splits.fold_cold_flags(folded(spark, folder), workspace.store).select(*tables.RATING_COLUMNS, "fold", "cold")
    return splits.repair_folds(flagged, FOLDS["k"])
