"""The whole pipeline on a small made-up corpus: junk, copies and leaks go, and token files keep the training order."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

import corpus_pipeline
from ratingkit.llm.mixing import mix_sources

WORDS = "the of and river stone cloud light paper walks under small green house window sings".split()
ITEM = "Small green house, under the quiet river of stone and paper light sings a long forgotten song tonight."


def test_token_files_follow_the_curriculum(spark, scratch):
    rng = random.Random(2)
    prose = lambda: " ".join(rng.choice(WORDS) + rng.choice(["", "", ".", ","]) for _ in range(rng.randrange(60, 120)))
    texts = [prose() for _ in range(150)]
    clean = [(k, text, "en", "abc"[k % 3], len(text)) for k, text in enumerate(texts)]
    junk = [(200 + k, " ".join(f"{w.upper()}#{k}$$$" for w in WORDS * 6), "en", "a", 0) for k in range(10)]
    other = [(300, texts[7], "en", "b", 0), (301, f"{prose()} {ITEM}", "en", "c", 0)]
    documents = spark.createDataFrame([*clean, *junk, *other], "doc_id long, text string, lang string, source string, n_chars long")
    documents.write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(k, 1, 0) for k in range(150)], "doc_id long, quality long, toxic long").write.parquet(f"{scratch}/labels.parquet")
    spark.createDataFrame([(1, ITEM)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")

    got = [row.doc_id for row in corpus_pipeline.run(spark, scratch).orderBy("start").collect()]
    uses = mix_sources(spark.createDataFrame(clean, documents.schema)).select("doc_id", F.explode("positions").alias("at"))
    assert got == [row.doc_id for row in uses.orderBy("at", "doc_id").collect()]
    assert got != sorted(got) and len(got) > len(set(got)) > 100
