"""Quality rules whose cutoff comes with a proven limit on false rejections.

Every document gets a few shares (symbols, capitals, repeated words, copied
lines).  Its score is the largest of them, each in percent of a customary limit.
On labelled documents, a cutoff for the score may be used in a stratum (a
language) only if an exact binomial test shows that it rejects no more than the
allowed part of the good documents there.  Cutoffs are tested from the strictest
on, until one fails, which needs no correction for their number; the strata
share ``DELTA``, the probability that any test is wrong.  Among the proven
cutoffs the one that best parts bad from good documents is taken; a stratum with
too few labels gets none and rejects nothing.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratingkit.llm.tables import broadcast_if_small
from ratingkit.llm.words import CODES, Block, blocks, byte_set, mix, per_row
from ratingkit.workspace import store

#: Parts, wholes and the percentage at which a text is commonly called bad.
RULES = (("n_symbols", "word_chars", 10), ("n_capitals", "word_chars", 30), ("n_repeat_words", "n_words", 50), ("n_dup_lines", "n_lines", 30))
MOST = 1000  # higher scores count as this one
RISK = 0.02  # of good documents of a stratum
DELTA = 0.05

SYMBOLS = byte_set(b"#*$%&|<>")
CAPITALS = byte_set(bytes(range(65, 91)))
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_capitals", "n_lines")


def repeated(keys: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Flags of keys that stand twice or more in their row, and of those that are not the first there."""
    keys = mix(keys + mix(rows.astype(np.uint64) + np.uint64(1)))
    order = np.argsort(keys, kind="stable")
    same = keys[order][1:] == keys[order][:-1]
    twice, later = np.zeros(len(keys), bool), np.zeros(len(keys), bool)
    later[order[1:][same]] = True
    twice[order[:-1][same]] = True
    return twice | later, later


def block_counts(block: Block) -> list[np.ndarray]:
    text, rows = block.text, block.rows
    prefix = block.prefix(CODES)
    words, row = block.hashes(block.starts, block.ends, prefix), block.row_of_word()
    inside = np.flatnonzero(row[2:] == row[:-2]) if len(row) > 2 else np.zeros(0, np.int64)
    windows = mix(mix(words[inside]) * np.uint64(31) + words[inside + 1]) * np.uint64(31) + words[inside + 2]
    at = inside[repeated(windows, row[inside])[0]]
    covered = np.zeros(len(words), bool)
    for k in range(3):
        covered[at + k] = True

    breaks = np.flatnonzero(text == 10)
    starts = np.union1d(rows[:-1], breaks + 1)
    starts = starts[starts < len(text)]
    ends = np.append(starts[1:], len(text))
    ends = ends - ((ends > starts) & (text[np.maximum(ends - 1, 0)] == 10))
    filled = np.searchsorted(block.starts, ends) > np.searchsorted(block.starts, starts)
    starts, ends = starts[filled], ends[filled]
    line_row = np.searchsorted(rows, starts, "right") - 1
    copied = repeated(block.hashes(starts, ends, prefix), line_row)[1]
    size = len(block)
    return [
        np.diff(block.bounds),
        per_row(block.solid & ((text & 0xC0) != 0x80), rows),
        per_row(SYMBOLS[text], rows),
        np.bincount(line_row[copied], minlength=size),
        per_row(covered, block.bounds),
        per_row(CAPITALS[text], rows),
        np.bincount(line_row, minlength=size),
    ]


def count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in blocks(batch.column(2)):
            own = [batch.column(k).slice(block.first_row, len(block)) for k in (0, 1)]
            yield pa.RecordBatch.from_arrays(
                [*own, *(pa.array(x.astype(np.int64)) for x in block_counts(block))], ["doc_id", "lang", *COUNTS]
            )


def allowed_rejections(good: int, risk: float, level: float) -> int:
    """The most rejections among ``good`` documents that prove a rate of at most ``risk``; -1 if none would.

    The largest k with P(X <= k) <= level for X binomial with rate ``risk``.
    """
    if good == 0:
        return -1
    k = np.arange(int(good * risk) + 1)
    ratios = np.log((good - k[:-1]) / (k[:-1] + 1) * risk / (1 - risk))
    log_mass = good * math.log1p(-risk) + np.concatenate(([0.0], np.cumsum(ratios)))
    return int(np.searchsorted(np.cumsum(np.exp(log_mass)), level, "right")) - 1


def choose_cutoffs(histogram: list, risk: float, delta: float) -> list[tuple]:
    """(lang, cutoff) from rows of lang, score, good, bad; a cutoff of None is never reached."""
    strata: dict = {}
    for lang, score, good, bad in histogram:
        strata.setdefault(lang, np.zeros((2, MOST + 1), np.int64))[:, score] += (good, bad)
    chosen = []
    for lang, table in strata.items():
        good, bad = table[:, ::-1].cumsum(axis=1)[:, ::-1]  # with that score or more
        most = allowed_rejections(int(good[0]), risk, delta / len(strata))
        gain = bad / max(1, bad[0]) - good / max(1, good[0])
        proven = [c for c in range(1, MOST + 1) if good[c] <= most and gain[c] > 0]
        chosen.append((lang, max(proven, key=lambda c: (gain[c], c), default=None)))
    return chosen


def quality_rules(documents: DataFrame, labels: DataFrame, risk: float = RISK, delta: float = DELTA) -> DataFrame:
    """Count what the rules need in every whole text and say which documents stay.

    ``documents`` has ``doc_id``, ``text`` (null: empty) and ``lang`` (null is a
    stratum of its own); ``labels`` has ``doc_id`` and ``quality`` (1 good, 0
    bad; others and contradictory ones are not used).  Other columns are
    ignored and every input row gives one row.

    A document fails the base rules with under 50 words, or if over half of
    them stand in a three-word window that occurs twice or more.  ``kept`` is
    false then, or if the score reaches the cutoff of its stratum.
    """
    texts = documents.select(
        F.col("doc_id").cast("long").alias("doc_id"), F.col("lang").cast("string").alias("lang"), F.col("text").cast("string").alias("text")
    )
    schema = "doc_id long, lang string, " + ", ".join(f"{c} long" for c in COUNTS)
    counts = store(texts.mapInArrow(count_batches, schema), "rule_counts")
    shares = [F.coalesce(F.try_divide(10_000 * F.col(part), limit * F.col(whole)), F.lit(0.0)) for part, whole, limit in RULES]
    score = F.least(F.floor(F.greatest(*shares)), F.lit(MOST)).cast("int")
    known = (
        labels.where("quality in (0, 1) and doc_id is not null")
        .groupBy("doc_id")
        .agg(F.min("quality").alias("quality"), F.max("quality").alias("most"))
        .where("quality = most")
        .select("doc_id", "quality")
    )
    fewest = math.ceil(math.log(delta) / math.log1p(-risk))
    per_score = (
        counts.select("doc_id", "lang", score.alias("score"))
        .join(known, "doc_id")
        .groupBy("lang", "score")
        .agg(F.sum("quality").alias("good"), F.sum(1 - F.col("quality")).alias("bad"))
    )
    per_score = store(per_score, "score_histogram")
    enough = per_score.groupBy("lang").agg(F.sum("good").alias("n")).where(F.col("n") >= fewest)
    usable = per_score.join(enough.select(F.col("lang").alias("known")), F.col("lang").eqNullSafe(F.col("known")), "left_semi")
    cutoffs = counts.sparkSession.createDataFrame(choose_cutoffs(usable.collect(), risk, delta), "stratum string, cutoff int")
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    rejected = F.coalesce(score >= F.col("cutoff"), F.lit(False))
    return counts.join(broadcast_if_small(cutoffs), F.col("lang").eqNullSafe(F.col("stratum")), "left").select(
        "doc_id", *COUNTS[:5], failed.alias("base_failed"), (~failed & ~rejected).alias("kept")
    )
