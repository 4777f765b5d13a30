"""Operators on small hand-built inputs with known answers, including odd rows."""

from __future__ import annotations

from ratingkit.operators import ingest, quality
from ratingkit.plans import data, splits
from pyspark.sql import functions as F

from ratingkit.operators import clustering, genres


def test_kmeans_separates_obvious_groups(spark):
    # Two groups of movies far apart over three users; movie 6 has a missing cell.
    cells = [
        (1, 10, 5.0), (1, 11, 5.0), (1, 12, 5.0),
        (2, 10, 4.8), (2, 11, 5.1), (2, 12, 4.9),
        (3, 10, 5.2), (3, 11, 4.9), (3, 12, 5.0),
        (4, 10, -5.0), (4, 11, -5.0), (4, 12, -5.0),
        (5, 10, -4.9), (5, 11, -5.2), (5, 12, -5.1),
        (6, 10, -5.0), (6, 11, -4.8),
    ]
    df = spark.createDataFrame(cells, "movie_id bigint, user_id bigint, value double")
    got = {r["movie_id"]: r["cluster"] for r in clustering.kmeans(df, k=2, seed=10).collect()}
    assert got[1] == got[2] == got[3]
    assert got[4] == got[5] == got[6]
    assert got[1] != got[4]


def test_genre_list_handles_odd_strings(spark):
    # Made-up genre strings: null, '(none)', lower case, blanks, a repeat and an empty field.
    rows = [(1, None), (2, "(none)"), (3, "drama|Drama"), (4, " Comedy |  | Sci-Fi"), (5, "")]
    df = spark.createDataFrame(rows, "movie_id bigint, genres string")
    got = {r["movie_id"]: sorted(r["g"]) for r in df.select("movie_id", genres.genre_list(F.col("genres")).alias("g")).collect()}
    assert got == {1: [], 2: [], 3: ["drama"], 4: ["comedy", "sci-fi"], 5: []}


def test_pairwise_distances_scale_for_missing_users(spark):
    # Movie 1 and 2 share users 10 and 11; user 12 rated only movie 1; movie 3 shares nobody with 2.
    cells = [(1, 10, 1.0), (1, 11, 2.0), (1, 12, 0.5), (2, 10, 0.0), (2, 11, 0.0), (3, 12, 1.0)]
    df = spark.createDataFrame(cells, "movie_id bigint, user_id bigint, value double")
    got = {(r["movie_a"], r["movie_b"]): (r["n_common"], r["distance"]) for r in clustering.movie_distances(df).collect()}
    n, d = got[(1, 2)]
    assert n == 2 and abs(d - ((1.0 + 4.0) * 3 / 2) ** 0.5) < 1e-12
    assert got[(2, 3)] == (0, None)
    assert got[(1, 3)][0] == 1


def test_changed_input_files_are_seen(spark, scratch):
    row = "{}L user_id, 2L movie_id, 3D rating, 0L rated_epoch, timestamp '2010-01-01 00:00:00' ingested_at"
    for k in (1, 2):
        spark.sql("select " + row.format(k)).write.mode("append").parquet(f"{scratch}/rating_log.parquet")
        assert data.current_ratings(spark, scratch).count() == k


def test_corrupt_epoch_and_line_ends(spark):
    # Values made up to look corrupt: an epoch of 10**13, and line ends inside a number.
    log = spark.sql("select 1L user_id, 2L movie_id, 3D rating, 10000000000000L rated_epoch, timestamp '2010-01-01 00:00:00' ingested_at")
    report = quality.rating_quality_report(log, spark.sql("select 2L movie_id"))
    assert {r["check"]: r["n"] for r in report.collect()}["late"] == 0
    lines = spark.createDataFrame([(1, "f", "12\r::34::5::6"), (2, "f", "12::34::5::6\r")], "line_id long, file_name string, line string")
    assert [r["reason"] for r in ingest.parse_rating_lines(lines).orderBy("line_id").collect()] == ["bad user_id", None]


def test_splits_report_moved_and_dropped_rows(spark, small_dir, caplog):
    held = splits.stratified_split(spark, small_dir).where("held").count()
    sides = dict(splits.holdout_split(spark, small_dir).groupBy("split").count().collect())
    assert f"{held - sides['validation']} held rows moved back" in caplog.text
    sides = dict(splits.train_test_split(spark, small_dir).groupBy("split").count().collect())
    dropped = splits.dev(spark, small_dir).count() - sides["train"] - sides["test"]
    assert dropped > 0 and f"{dropped} cold test rows dropped" in caplog.text
