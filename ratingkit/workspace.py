"""Shared storage for intermediate tables.

Jobs write the tables they reuse (splits, effect tables, linkage rounds) as
Parquet under the folder the session names in ``spark.checkpoint.dir``, which
on a cluster is shared storage.  A written table cuts the lineage, survives the
loss of executors, and carries exact size statistics, so the planner can
broadcast it only when it really is small.

A table built by the same code from the same input files and parameters is
written once and then read back, in later applications too, so a stopped job
goes on where it was.  New, changed or removed input files lead to new tables.
Every write has a folder of its own, which counts once its ``_SUCCESS`` marker
is there: half-finished ones are left alone and never read.  Tables that are kept
up to date from run to run, and streams, have folders that new code finds again.
"""

from __future__ import annotations

import hashlib
import json
import tempfile
import threading
import uuid
from collections.abc import Callable
from functools import cache
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

_LOCK = threading.Lock()
_LOCAL_ROOT: dict[str, str] = {}


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder; a local temporary one only on a local master."""
    root = spark.conf.get("spark.checkpoint.dir", None) or _LOCAL_ROOT.get("path")
    if not root:
        sc = spark.sparkContext
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder on shared storage")
        root = tempfile.mkdtemp(prefix="ratingkit-")
        _LOCAL_ROOT["path"] = root
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def app_folder(spark: SparkSession) -> str:
    return f"{checkpoint_root(spark)}/ratingkit/{spark.sparkContext.applicationId}"


def table_path(spark: SparkSession, name: str, params: dict) -> str:
    return f"{checkpoint_root(spark)}/ratingkit/{code_version()}/{name}/{digest(params)}"


def digest(params: dict) -> str:
    return hashlib.sha1(json.dumps(params, sort_keys=True, default=str).encode()).hexdigest()[:16]


@cache
def code_version() -> str:
    """Changes with the sources of this package, so that stored tables never outlive the code that made them."""
    sources = sorted(Path(__file__).parent.rglob("*.py"))
    return hashlib.sha1(b"".join(p.read_bytes() for p in sources)).hexdigest()[:12]


def input_version(spark: SparkSession, params: dict) -> list[str]:
    """Names, sizes and times of the files of the dataset folder in ``params``, if it names one."""
    if "folder" not in params:
        return []
    jvm = spark.sparkContext._jvm
    found = []
    for table in ("rating_log", "rating_lines", "movies", "movie_lines"):
        path = jvm.org.apache.hadoop.fs.Path(f"{params['folder'].rstrip('/')}/{table}.parquet")
        fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        if fs.exists(path):
            files = fs.listFiles(path, True)
            while files.hasNext():
                status = files.next()
                found.append(f"{status.getPath()}:{status.getLen()}:{status.getModificationTime()}")
    return sorted(found)


def committed(spark: SparkSession, path: str) -> str | None:
    """The first finished write among the folders below ``path``."""
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(path)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(root):
        return None
    names = sorted(status.getPath().getName() for status in fs.listStatus(root) if status.isDirectory())
    return next((f"{path}/{n}" for n in names if fs.exists(jvm.org.apache.hadoop.fs.Path(f"{path}/{n}/_SUCCESS"))), None)


def materialize(
    spark: SparkSession,
    name: str,
    params: dict,
    build: Callable[[], DataFrame],
    partition_by: list[str] | None = None,
) -> DataFrame:
    """Write ``build()`` once and return the table read back."""

    def write(path: str) -> None:
        build().write.partitionBy(*(partition_by or [])).parquet(path)

    return spark.read.parquet(written(spark, name, params, write))


def written(spark: SparkSession, name: str, params: dict, write: Callable[[str], None]) -> str:
    """A finished folder of files of any format; ``write`` makes it, in a folder of its own, if there is none yet."""
    path = table_path(spark, name, params | {"input files": input_version(spark, params)})
    done = committed(spark, path)
    if done is None:
        done = f"{path}/{uuid.uuid4().hex}"
        write(done)
    return done


def state_path(spark: SparkSession, name: str, params: dict) -> str:
    """A folder for what must outlast changes of the code: versions of a table, or a stream's sink and checkpoint."""
    return f"{checkpoint_root(spark)}/ratingkit/state/{name}/{digest(params)}"


def fresh_path(spark: SparkSession, name: str) -> str:
    """A folder of this application that does not exist yet."""
    return f"{app_folder(spark)}/{name}/{uuid.uuid4().hex}"


def store(df: DataFrame, name: str) -> DataFrame:
    """Write an intermediate table to a fresh folder of this application and read it back.

    Used where one result feeds several later steps: it is computed once, its
    lineage is cut, and the planner sees its real size.
    """
    path = fresh_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


_MEMO: dict[tuple, object] = {}


def memo(spark: SparkSession, name: str, params: dict, build: Callable[[], object]) -> object:
    """Build a value (typically a set of stored tables) once per application and parameters."""
    params = params | {"input files": input_version(spark, params)}
    key = (spark.sparkContext.applicationId, name, json.dumps(params, sort_keys=True, default=str))
    with _LOCK:
        if key in _MEMO:
            return _MEMO[key]
    value = build()
    with _LOCK:
        _MEMO[key] = value
    return value
