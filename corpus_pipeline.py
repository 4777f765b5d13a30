"""From raw documents to token files for training, in five stages.

Every stage takes the session, the documents that the stage before left, and the
dataset folder.  Its result is written as Parquet and read again as the next
stage's input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratingkit.llm.decontaminate import without_leaks
from ratingkit.llm.jobs import table, tokenizer_file
from ratingkit.llm.mixing import training_order
from ratingkit.llm.near_dup import distinct_documents
from ratingkit.llm.quality_model import good_documents
from ratingkit.llm.token_files import token_index, write_token_files
from ratingkit.workspace import fresh_path, store


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that read unlike trusted text."""
    return good_documents(docs, table(spark, sf_dir, "labels"))


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of every group of near-duplicates."""
    return distinct_documents(docs)


def drop_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold an item of the benchmark."""
    return without_leaks(docs, table(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents until the sources have their weights, in training order."""
    return training_order(docs)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write token files in training order and return their index.

    The mix is stored in this order, which its files' names and rows still tell.
    """
    path = fresh_path(spark, "token_files")
    stored_order = F.col("_metadata.file_name"), F.col("_metadata.row_index")
    write_token_files(docs, path, tokenizer_file("byte_bpe_50k.json"), order=stored_order)
    return token_index(spark, path)


STAGES = [
    ("quality", keep_good),
    ("near_duplicates", drop_copies),
    ("decontamination", drop_leaks),
    ("mixing", mix),
    ("token_files", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir), f"corpus_{name}")
    return docs
