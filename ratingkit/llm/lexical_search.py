"""Exact ranked search of all documents for a set of queries, by impact vectors in order of their length.

A document's vector holds what each query term that occurs in it adds to a score.
A score is then the sum of some coordinates, and by the Cauchy-Schwarz inequality
at most the vector's length times the square root of the query's number of terms.
Vectors are stored by length, the longest first.  These are searched first; the
scores found there tell how long a vector must be to matter, and the scan skips
whatever is shorter.  Inside a bucket of vectors of similar length, a query's
frequent terms are put aside as long as they could not lift a vector over the bar by
themselves.  The coordinates of the others, and the length of what is left, then
bound each score; only vectors that may pass are scored, in whole numbers.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ratingkit.llm.tables import slices
from ratingkit.llm.words import blocks
from ratingkit.workspace import store

TOP = 10
#: Queries are searched in groups with about this many terms, which is what the driver and each task hold.
GROUP_TERMS = 1_000_000
#: So many of the longest vectors are searched first.
FIRST_VECTORS = 10_000
BUCKET = 1_000
PAIRS = 1 << 21

#: Terms are runs of letters, digits and characters beyond ASCII; capital letters A-Z count as small ones.
FOLD = np.full(256, 32, np.uint8)
for kept in (range(48, 58), range(97, 123), range(128, 256)):
    FOLD[list(kept)] = list(kept)
FOLD[65:91] = FOLD[97:123]

COUNTS = "doc_id long, n long, terms array<int>, tf array<int>"
VECTORS = "doc_id long, length double, terms array<int>, impacts array<long>"
FOUND = "item int, doc_id long, score long"


def folded(column: pa.Array) -> pa.Array:
    """The texts with a space for every character outside terms."""
    column = column.fill_null("").cast(pa.large_binary())
    _, offsets, data = column.buffers()
    data = FOLD[np.frombuffer(data, np.uint8)] if data is not None and data.size else np.zeros(0, np.uint8)
    return pa.Array.from_buffers(pa.large_binary(), len(column), [None, offsets, pa.py_buffer(data)], offset=column.offset)


def lists(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(bounds.astype(np.int32), values)


def term_counts(batches: Iterator[pa.RecordBatch], vocabulary: np.ndarray | None) -> Iterator[pa.RecordBatch]:
    """Terms of each text with their numbers of occurrences: all as hashes, or those of a sorted vocabulary by their place in it.

    A hash has 64 bits, so even among billions of different terms hardly any is taken for one of the vocabulary.
    """
    for batch in batches:
        for part in slices(batch, batch.schema.names[1]):
            for block in blocks(folded(part.column(1))):
                terms, row = block.word_hashes(), block.row_of_word()
                if vocabulary is not None:
                    place = np.minimum(np.searchsorted(vocabulary, terms), len(vocabulary) - 1)
                    known = vocabulary[place] == terms
                    terms, row = place[known], row[known]
                order = np.lexsort((terms, row))
                terms, row = terms[order], row[order]
                new = np.flatnonzero(np.concatenate(([True], (terms[1:] != terms[:-1]) | (row[1:] != row[:-1])))) if len(terms) else np.zeros(0, np.int64)
                tf = np.diff(np.append(new, len(terms))).astype(np.int32)
                bounds = np.searchsorted(row[new], np.arange(len(block) + 1))
                values = terms[new].view(np.int64) if vocabulary is None else terms[new].astype(np.int32)
                ids = part.column(0).slice(block.first_row, len(block))
                yield pa.RecordBatch.from_arrays([ids, pa.array(np.diff(block.bounds)), lists(values, bounds), lists(tf, bounds)], ["doc_id", "n", "terms", "tf"])


def flat(batch: pa.RecordBatch, name: str) -> np.ndarray:
    return batch.column(name).flatten().to_numpy(zero_copy_only=False)


def bounds_of(batch: pa.RecordBatch) -> np.ndarray:
    sizes = batch.column("terms").value_lengths().to_numpy(zero_copy_only=False)
    return np.concatenate(([0], np.cumsum(sizes, dtype=np.int64)))


def impact_vectors(batches: Iterator[pa.RecordBatch], weights: np.ndarray, documents: int, terms: int) -> Iterator[pa.RecordBatch]:
    """What each term adds to a score, in whole numbers: its weight times its frequency, damped by the document's size."""
    for batch in batches:
        bounds, term, tf = bounds_of(batch), flat(batch, "terms"), flat(batch, "tf").astype(np.int64)
        size = 100 - 90 + (90 * batch.column("n").to_numpy() * documents) // terms
        impact = weights[term] * ((1_000_000_000 * tf) // (1000 * tf + 8 * np.repeat(size, np.diff(bounds))))
        row = np.repeat(np.arange(len(size)), np.diff(bounds))
        length = np.sqrt(np.bincount(row, impact.astype(float) ** 2, len(size)))
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(length), batch.column("terms"), lists(impact, bounds)], ["doc_id", "length", "terms", "impacts"]
        )


@dataclass
class Queries:
    """The terms of all queries, each query's rarest first, and the score that a document must reach."""

    item: np.ndarray
    term: np.ndarray
    size: np.ndarray  # terms per query
    bar: np.ndarray

    def __post_init__(self):
        self.start = np.concatenate(([0], np.cumsum(self.size)))
        self.place = np.arange(len(self.item)) - self.start[self.item]
        self.by_term = np.argsort(self.term, kind="stable")


def spread(values: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each index repeated ``n`` times, and consecutive numbers from its value on."""
    index = np.repeat(np.arange(len(n)), n)
    return index, np.arange(len(index)) - np.repeat(np.cumsum(n) - n, n) + values[index]


def candidates(queries: Queries, bar: np.ndarray, row, term, impact, length) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of query and vector whose score may reach the bar."""
    aside = np.minimum(np.floor((bar / max(length.max(), 1.0) * (1 - 1e-9)) ** 2), queries.size).astype(np.int64)
    used = queries.by_term[(queries.place < (queries.size - aside)[queries.item])[queries.by_term]]
    if not len(used):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    first, past = (np.searchsorted(queries.term[used], term, side) for side in ("left", "right"))
    # A vector meets all queries that share one of its terms; a bounded number of these meetings is held at a time.
    meetings = np.cumsum(np.bincount(row, past - first, len(length)))
    cuts = np.searchsorted(meetings, np.arange(PAIRS, meetings[-1], PAIRS))
    found = []
    for lo, hi in zip([0, *cuts], [*cuts, len(length)]):
        own = slice(*np.searchsorted(row, (lo, hi)))
        entry, at = spread(first[own], (past - first)[own])
        x = impact[own][entry].astype(float)
        pairs, index = np.unique(queries.item[used[at]] * len(length) + row[own][entry], return_inverse=True)
        item, vector = pairs // len(length), pairs % len(length)
        rest = np.sqrt(np.maximum(length[vector] ** 2 - np.bincount(index, x * x, len(pairs)), 0))
        most = np.bincount(index, x, len(pairs)) + np.sqrt(aside[item]) * rest
        found.append(pairs[most * (1 + 1e-9) + 1 >= bar[item]])
    pairs = np.concatenate(found)
    return pairs // len(length), pairs % len(length)


def scores(queries: Queries, item, vector, row, term, impact) -> np.ndarray:
    """Exact scores of pairs, from the vectors' sorted coordinates."""
    pair, at = spread(queries.start[item], queries.size[item])
    width = int(max(term.max(), queries.term.max())) + 1
    known, asked = row * width + term, vector[pair] * width + queries.term[at]
    place = np.minimum(np.searchsorted(known, asked), len(known) - 1)
    out = np.zeros(len(item), np.int64)
    hit = known[place] == asked
    np.add.at(out, pair[hit], impact[place[hit]])
    return out


def search(batches: Iterator[pa.RecordBatch], queries: Queries) -> Iterator[pa.RecordBatch]:
    """The best documents of this task for each query, of those that reach its bar."""
    bar, best = queries.bar.astype(float), [np.zeros(0, np.int64)] * 3
    for batch in batches:
        bounds, terms, impacts = bounds_of(batch), flat(batch, "terms").astype(np.int64), flat(batch, "impacts")
        ids, lengths = batch.column("doc_id").to_numpy(), batch.column("length").to_numpy()
        for lo in range(0, len(ids), BUCKET):
            hi = min(lo + BUCKET, len(ids))
            inside = slice(bounds[lo], bounds[hi])
            row = np.repeat(np.arange(hi - lo), np.diff(bounds[lo : hi + 1]))
            entries = row, terms[inside], impacts[inside]
            item, vector = candidates(queries, bar, *entries, lengths[lo:hi])
            if not len(item):
                continue
            score = scores(queries, item, vector, *entries)
            good = (score > 0) & (score >= bar[item])
            item, score, doc = (np.concatenate(x) for x in zip(best, (item[good], score[good], ids[lo:hi][vector[good]])))
            order = np.lexsort((doc, -score, item))
            item, score, doc = item[order], score[order], doc[order]
            rank = np.arange(len(item)) - np.searchsorted(item, item)
            last = rank == TOP - 1
            bar[item[last]] = np.maximum(bar[item[last]], score[last])
            best = [x[rank < TOP] for x in (item, score, doc)]
    item, score, doc = best
    yield pa.RecordBatch.from_arrays([pa.array(item.astype(np.int32)), pa.array(doc), pa.array(score)], ["item", "doc_id", "score"])


def best_documents(found: DataFrame) -> DataFrame:
    order = Window.partitionBy("item").orderBy(F.desc("score"), "doc_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= TOP)


def search_group(texts: DataFrame, items: list) -> DataFrame:
    """Search all documents for one group of queries, given as rows of an id and hashed terms."""
    spark = texts.sparkSession
    hashes = np.concatenate([np.array(row.terms, np.int64) for row in items]).view(np.uint64)
    vocabulary, term = np.unique(hashes, return_inverse=True)
    item = np.repeat(np.arange(len(items)), [len(row.terms) for row in items])
    shared = spark.sparkContext.broadcast(vocabulary)
    counts = store(texts.mapInArrow(lambda batches: term_counts(batches, shared.value), COUNTS).where("n > 0"), "term_counts")
    total = counts.agg(F.count("*").alias("documents"), F.sum("n").alias("terms")).first()

    df = np.zeros(len(vocabulary), np.int64)
    for row in counts.select(F.explode("terms").alias("term")).groupBy("term").count().toLocalIterator():
        df[row["term"]] = row["count"]
    weights = np.floor(1000 * np.log((2 * total.documents + 2) / (2 * df + 1))).astype(np.int64)
    shared_weights = spark.sparkContext.broadcast(weights)
    n_documents, n_terms = total.documents, total.terms or 1
    vectors = counts.where("doc_id is not null and size(terms) > 0").mapInArrow(
        lambda batches: impact_vectors(batches, shared_weights.value, n_documents, n_terms), VECTORS
    )
    vectors = store(vectors.repartitionByRange(F.desc("length"), "doc_id").sortWithinPartitions(F.desc("length")), "impact_vectors")

    order = np.lexsort((-weights[term], item))
    size = np.bincount(item, minlength=len(items))
    queries = lambda bar: spark.sparkContext.broadcast(Queries(item[order], term[order], size, bar))
    share = min(1.0, FIRST_VECTORS / max(1, vectors.count()))
    cut = vectors.agg(F.percentile_approx("length", 1 - share, 10_000)).first()[0] or 0.0
    start = queries(np.zeros(len(items)))
    first = best_documents(vectors.where(F.col("length") >= cut).mapInArrow(lambda batches: search(batches, start.value), FOUND))
    first = store(first.drop("rank"), "first_found")
    bar = np.zeros(len(items))
    for row in first.groupBy("item").agg(F.min("score").alias("least"), F.count("*").alias("n")).where(F.col("n") == TOP).toLocalIterator():
        bar[row["item"]] = row["least"]
    rest = queries(bar)
    shortest = float((bar / np.sqrt(np.maximum(size, 1))).min()) * (1 - 1e-9)
    others = vectors.where((F.col("length") < cut) & (F.col("length") >= shortest)).mapInArrow(lambda batches: search(batches, rest.value), FOUND)
    names = spark.createDataFrame([(k, row.item_id) for k, row in enumerate(items)], "item int, item_id long")
    return best_documents(first.unionByName(others)).join(F.broadcast(names), "item").select("item_id", "rank", "doc_id", "score")


def search_documents(documents: DataFrame, items: DataFrame) -> DataFrame:
    """The ten documents with the highest scores for each item.

    ``documents`` has ``doc_id`` and ``text``, ``items`` has ``item_id`` and
    ``text``; other columns are ignored.  Null texts have no terms.  Rows that
    repeat an ``item_id`` are one item with the terms of all; each row of
    ``documents`` is a document, and one without an id counts for the frequency of
    terms but is not listed.  Items that share no term with any document have no rows.

    Returns ``item_id``, ``rank`` (from 1; equal scores by ascending id),
    ``doc_id`` and ``score``.
    """
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    asked = items.select(F.col("item_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    asked = asked.mapInArrow(lambda batches: term_counts(batches, None), COUNTS.replace("terms array<int>", "terms array<long>"))
    asked = asked.select(F.col("doc_id").alias("item_id"), F.explode("terms").alias("term")).groupBy("item_id").agg(F.collect_set("term").alias("terms"))
    asked = store(asked, "query_terms")
    groups = -(-(asked.agg(F.sum(F.size("terms"))).first()[0] or 0) // GROUP_TERMS)
    group = F.pmod(F.xxhash64("item_id"), F.lit(max(1, groups)))
    found = asked.limit(0).select("item_id", F.lit(0).alias("rank"), F.lit(0).cast("long").alias("doc_id"), F.lit(0).cast("long").alias("score"))
    for k in range(groups):
        rows = asked.where(group == k).collect()
        if rows:
            found = found.unionByName(search_group(texts, rows))
    return found
