"""Jobs over a dataset folder with ``documents``, ``labels``, ``benchmark`` and ``pages`` tables.

Each takes the session and the folder.  Most return one row per document;
``benchmark_leaks`` returns the leaks, ``filter_audit`` counts, ``main_texts`` one row
per page and ``document_search`` the best documents of each benchmark item.  Tokenizer files are looked up in
the folder that the environment variable ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from ratingkit.llm.decontaminate import find_leaks
from ratingkit.llm.filter_audit import audit_filters
from ratingkit.llm.lexical_search import search_documents
from ratingkit.llm.main_text import extract_main_text
from ratingkit.llm.mixing import mix_sources
from ratingkit.llm.near_dup import near_duplicates
from ratingkit.llm.pii import find_personal_data, personal_data_digest
from ratingkit.llm.quality_model import classify_quality
from ratingkit.llm.quality_rules import quality_rules
from ratingkit.llm.secret_scan import find_secrets, secret_digest
from ratingkit.llm.token_counts import count_tokens
from ratingkit.llm.token_files import token_index, write_token_files
from ratingkit.workspace import fresh_path


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    return personal_data_digest(find_personal_data(table(spark, folder, "documents")))


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Write every document's token ids to ORC files and list what these hold."""
    path = fresh_path(spark, "token_files")
    write_token_files(table(spark, folder, "documents"), path, tokenizer_file("byte_bpe_50k.json"))
    return token_index(spark, path)


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicates by pairs of words, which also finds copies of short texts."""
    return near_duplicates(table(spark, folder, "documents"), shingle_words=2)


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    return mix_sources(table(spark, folder, "documents"))


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    return count_tokens(table(spark, folder, "documents"), tokenizer_file("piece_bpe_32k.model"))


def secrets(spark: SparkSession, folder: str) -> DataFrame:
    return secret_digest(find_secrets(table(spark, folder, "documents")))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    return classify_quality(table(spark, folder, "documents"), table(spark, folder, "labels"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    leaks = find_leaks(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
    return leaks.select("doc_id", "item_id", "first_word", "n_words", "similarity")


def rule_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    return quality_rules(table(spark, folder, "documents"), table(spark, folder, "labels"))


def filter_audit(spark: SparkSession, folder: str) -> DataFrame:
    return audit_filters(table(spark, folder, "documents"), table(spark, folder, "labels"))


def main_texts(spark: SparkSession, folder: str) -> DataFrame:
    return extract_main_text(table(spark, folder, "pages"))


def document_search(spark: SparkSession, folder: str) -> DataFrame:
    return search_documents(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
