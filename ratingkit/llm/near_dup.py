"""Near-duplicate documents by b-bit MinHash, confirmed on whole shingle sets.

Every document becomes a set of word shingles and 128 minima.  Groups of four
minima are hashed into 32 bands: two documents with similarity 0.8 share no
band with a probability of 5e-8.  Of each minimum only the low four bits are
kept, packed into eight longs, from which the similarity of a candidate pair is
estimated with bit counts and corrected for chance matches.  What passes is
confirmed by intersecting the full sets.

Copies and large groups never meet in all pairs.  Equal sets are one node.  In
a band bucket, every member is first compared with the smallest id only; most
of a group is then one component, and just the members outside the component
of that smallest id are compared with the rest of the bucket, so no link that
could join two components is left out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratingkit.llm.components import components
from ratingkit.llm.tables import broadcast_if_small
from ratingkit.llm.words import Block, blocks, mix
from ratingkit.workspace import store

ROWS, BANDS, BITS = 4, 32, 4
HASHES = ROWS * BANDS
LONGS = HASHES * BITS // 64
#: Estimates this far below the threshold are over five standard deviations away.
SLACK = 0.2

_RANDOM = np.random.default_rng(20).integers(0, 1 << 32, (2, HASHES), dtype=np.uint32)
FACTORS, SHIFTS = _RANDOM[0] | np.uint32(1), _RANDOM[1]


def shingle_sets(block: Block, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of each document, sorted, end to end, and where each document begins."""
    words = block.word_hashes(lower=True)
    n = np.diff(block.bounds)
    row = block.row_of_word()
    place = np.arange(len(words)) - block.bounds[:-1][row]
    whole = place + width <= n[row]
    short = (n[row] < width) & (place == 0)
    first = np.flatnonzero(whole | short)
    span = np.minimum(n[row][first], width)
    out = span.astype(np.uint64)
    for k in range(width):
        inside = k < span
        out[inside] = mix(out[inside] * np.uint64(31) + words[first[inside] + k])
    row = row[first]
    order = np.lexsort((out, row))
    out, row = out[order], row[order]
    new = np.ones(len(out), bool)
    new[1:] = (out[1:] != out[:-1]) | (row[1:] != row[:-1])
    out, row = out[new], row[new]
    return out, np.searchsorted(row, np.arange(len(block) + 1))


def signatures(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in blocks(batch.column(1)):
            shingles, bounds = shingle_sets(block, width)
            n = np.diff(bounds)
            full = np.flatnonzero(n)
            at = bounds[:-1][full]
            minima = np.zeros((len(block), HASHES), np.uint32)
            digest = np.zeros((len(block), 2), np.uint64)
            if len(full):
                high = (shingles >> np.uint64(32)).astype(np.uint32)
                for k in range(HASHES):
                    minima[full, k] = np.minimum.reduceat(high * FACTORS[k] + SHIFTS[k], at)
                digest[full, 0] = np.add.reduceat(mix(shingles), at)
                digest[full, 1] = np.add.reduceat(mix(shingles ^ np.uint64(0x5851F42D4C957F2D)), at)
            band = np.zeros((len(block), BANDS), np.uint64)
            band += np.arange(1, BANDS + 1, dtype=np.uint64)
            for k in range(ROWS):
                band = mix(band * np.uint64(31) + minima[:, k::ROWS])
            low = (minima & np.uint32((1 << BITS) - 1)).astype(np.uint64).reshape(len(block), LONGS, -1)
            packed = (low << (np.arange(64 // BITS, dtype=np.uint64) * np.uint64(BITS))).sum(axis=2, dtype=np.uint64)
            lists = lambda x: pa.ListArray.from_arrays(
                np.arange(len(x) + 1, dtype=np.int32) * x.shape[1], np.ascontiguousarray(x).view(np.int64).ravel()
            )
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0).slice(block.first_row, len(block)),
                    pa.array(n.astype(np.int64)),
                    pa.array([x.tobytes() for x in digest], pa.binary()),
                    lists(band),
                    lists(packed),
                ],
                ["id", "n_shingles", "digest", "bands", "packed"],
            )


def full_sets(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in blocks(batch.column(1)):
            shingles, bounds = shingle_sets(block, width)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0).slice(block.first_row, len(block)),
                    pa.ListArray.from_arrays(bounds.astype(np.int32), shingles.view(np.int64)),
                ],
                ["id", "shingles"],
            )


def estimated_similarity(a: Column, b: Column) -> Column:
    """Share of equal minima by their low bits, less the share that agrees by chance."""
    differ = F.lit(0)
    for k in range(LONGS):
        x = a[k].bitwiseXOR(b[k])
        x = x.bitwiseOR(F.shiftrightunsigned(x, 2))
        x = x.bitwiseOR(F.shiftrightunsigned(x, 1))
        differ = differ + F.bit_count(x.bitwiseAND(F.lit(0x1111111111111111)))
    chance = 2.0**-BITS
    return (1 - differ / HASHES - chance) / (1 - chance)


def confirm(pairs: DataFrame, nodes: DataFrame, texts: DataFrame, width: int, percent: int) -> DataFrame:
    """The pairs whose full sets reach the similarity; estimates only rule out what is far below it."""
    packed = nodes.select("id", "packed")
    likely = (
        pairs.join(packed.toDF("a", "packed_a"), "a")
        .join(packed.toDF("b", "packed_b"), "b")
        .where(estimated_similarity(F.col("packed_a"), F.col("packed_b")) >= percent / 100 - SLACK)
        .select("a", "b")
    )
    likely = store(likely, "likely_pairs")
    wanted = store(likely.select(F.col("a").alias("id")).union(likely.select("b")).distinct(), "likely_ids")
    sets = store(
        texts.join(broadcast_if_small(wanted), "id", "left_semi").mapInArrow(
            lambda batches: full_sets(batches, width), "id long, shingles array<long>"
        ),
        "shingle_sets",
    )
    both = F.size(F.array_intersect("set_a", "set_b"))
    return (
        likely.join(sets.toDF("a", "set_a"), "a")
        .join(sets.toDF("b", "set_b"), "b")
        .where(100 * both >= percent * (F.size("set_a") + F.size("set_b") - both))
        .select("a", "b")
    )


def near_duplicates(documents: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose shingle sets have a Jaccard similarity of ``percent`` or more, directly or by links.

    Reads ``doc_id`` and ``text``; other columns are ignored.  Words are
    lower-cased in A-Z only.  A text with fewer words than a shingle is one
    shingle; a null text, or one without words, has an empty set and no links.
    Rows that repeat a ``doc_id`` are one document, linked where any of its
    texts is.  Rows without a ``doc_id`` are returned unlinked and kept.

    Returns one row per input row: ``doc_id``, ``n_shingles``,
    ``component_id`` (the smallest id reachable) and ``kept`` (true for the
    document that has this id).
    """
    texts = documents.select(F.col("doc_id").cast("long").alias("id"), F.col("text").cast("string").alias("text"))
    schema = "id long, n_shingles long, digest binary, bands array<long>, packed array<long>"
    marks = store(texts.mapInArrow(lambda batches: signatures(batches, shingle_words), schema), "signatures")

    linkable = marks.where("n_shingles > 0 and id is not null")
    nodes = linkable.groupBy("digest").agg(
        F.min("id").alias("id"), F.any_value("bands").alias("bands"), F.any_value("packed").alias("packed")
    )
    nodes = store(nodes, "distinct_sets")
    same_set = linkable.join(nodes.select("digest", F.col("id").alias("node")), "digest").select("id", "node")

    members = nodes.select("id", F.explode("bands").alias("bucket"))
    buckets = members.groupBy("bucket").agg(F.min("id").alias("pivot"), F.count("*").alias("n")).where("n > 1")
    groups = store(members.join(buckets.drop("n"), "bucket"), "band_groups")
    stars = groups.where("id != pivot").select(F.col("pivot").alias("a"), F.col("id").alias("b")).distinct()
    links = store(confirm(stars, nodes, texts, shingle_words, percent), "links_to_smallest")

    labels = components(links)
    named = groups.join(labels, "id", "left").select("bucket", "id", "pivot", F.coalesce("label", "id").alias("label"))
    named = named.join(labels.toDF("pivot", "pivot_label"), "pivot", "left").withColumn(
        "outside", F.col("label") != F.coalesce("pivot_label", "pivot")
    )
    named = store(named.select("bucket", "id", "pivot", "label", "outside"), "labelled_groups")
    outside = named.where("outside").select("bucket", F.col("id").alias("other"), F.col("label").alias("other_label"))
    apart = (
        named.where("id != pivot")
        .join(outside, "bucket")
        .where("label != other_label and (not outside or id < other)")
        .select(F.least("id", "other").alias("a"), F.greatest("id", "other").alias("b"))
        .distinct()
    )
    more = confirm(apart, nodes, texts, shingle_words, percent)
    every = links.union(more).union(same_set.where("id != node").distinct())
    labels = components(every)
    return marks.join(labels, "id", "left").select(
        F.col("id").alias("doc_id"),
        "n_shingles",
        F.coalesce("label", "id").alias("component_id"),
        F.coalesce("label", "id").eqNullSafe(F.col("id")).alias("kept"),
    )


def distinct_documents(documents: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """One document of every group of near-duplicates, the one with the smallest id, with all its columns.

    Of rows that repeat a ``doc_id`` one stays; all rows without an id stay.
    """
    groups = store(near_duplicates(documents, shingle_words, percent).where("doc_id is not null"), "near_duplicates")
    repeated = groups.groupBy("doc_id").agg(F.count("*").alias("n"), F.bool_and("kept").alias("kept")).where("n > 1 or not kept")
    repeated = store(repeated, "repeated_documents")
    same = lambda other: documents["doc_id"] == other["doc_id"]
    single = documents.join(broadcast_if_small(repeated), same(repeated), "left_anti")
    again = repeated.where("kept")
    if again.isEmpty():
        return single
    return single.unionByName(documents.join(broadcast_if_small(again), same(again), "left_semi").dropDuplicates(["doc_id"]))
