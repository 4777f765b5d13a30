"""Tables replaced atomically: each write is a new numbered version folder.

A reader takes the highest version whose ``_SUCCESS`` marker exists, so a job
that stops half way leaves the previous version in place and the next write
simply takes a higher number.  Replacing a table this way also lets a job read
the current version while it writes the next one, which Spark does not allow
for a single folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

_PREFIX = "v="


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath, jvm


def versions(spark: SparkSession, path: str) -> list[tuple[int, bool]]:
    """(version, committed) for every version folder under ``path``."""
    fs, hpath, jvm = _fs(spark, path)
    if not fs.exists(hpath):
        return []
    out = []
    for status in fs.listStatus(hpath):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(_PREFIX) and name[len(_PREFIX):].isdigit():
            done = fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS"))
            out.append((int(name[len(_PREFIX):]), bool(done)))
    return sorted(out)


def current_version(spark: SparkSession, path: str) -> int | None:
    done = [v for v, ok in versions(spark, path) if ok]
    return done[-1] if done else None


def read_current(spark: SparkSession, path: str) -> DataFrame | None:
    v = current_version(spark, path)
    return None if v is None else spark.read.parquet(f"{path}/{_PREFIX}{v:08d}")


def write_version(df: DataFrame, path: str) -> int:
    """Write ``df`` as the next version and return its number; readers switch when it commits."""
    spark = df.sparkSession
    existing = versions(spark, path)
    nxt = (existing[-1][0] + 1) if existing else 1
    df.write.parquet(f"{path}/{_PREFIX}{nxt:08d}")
    return nxt
