"""Document quality by the perplexity of a Kneser-Ney model of trusted text.

The model gives each byte of a text a probability from the four bytes before it,
so it knows how the words of a language are spelled and joined, also words that it
never saw.  A word equal to the one before it counts as one rare byte, so that
repetition stands out.  Every language has its own model, made from all its trusted text.

Each task adds up the n-grams that it reads and sends each different one once.  The
counts stay spread over the cluster by language and context.  The different n-grams of
the documents, a few thousand documents at a time, are looked up where the counts
are, and their bits return to these documents.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratingkit.llm.tables import broadcast_if_small, slices
from ratingkit.llm.words import Block, blocks, mix
from ratingkit.workspace import store

ORDER = 5  # bytes of an n-gram; its key has the context, nearest byte first, then the byte that it judges
KEY_BITS = np.uint64(8 * ORDER)
KEY = (np.uint64(1) << KEY_BITS) - np.uint64(1)
REPEAT = 0xFF  # never in UTF-8
PART_BYTES = 1 << 24
PARTS = 256  # of the documents that ask one task for bits
RANGES = 50_000  # of ids; more parts than these share a range by hash
SHARDS = (64, 4096)  # of each model, by the size of the corpus
SLICE = 1 << 26
WAITING = 1 << 19  # n-grams that may wait before they are added up
PRIOR_BYTES = 120
QUANTILE = 0.999


def ngrams(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """The key of every n-gram that lies in one text, and its row.

    For a word equal to the one before it there is one n-gram: that word's end, and ``REPEAT``.
    """
    words, row_of_word = block.word_hashes(), block.row_of_word()
    again = 1 + np.flatnonzero((words[1:] == words[:-1]) & (row_of_word[1:] == row_of_word[:-1]))
    size = max(0, len(block.text) - ORDER + 1)
    codes, edges = block.text.astype(np.uint64), np.zeros(len(block.text) + 1, np.int8)
    after = block.ends[again - 1]
    codes[after] = REPEAT
    keys = codes[ORDER - 1 :].copy()
    codes[after] = block.text[after]
    for k in range(ORDER - 1):
        keys |= codes[k : k + size] << np.uint64(8 * (k + 1))
    np.add.at(edges, after + 1, 1)
    np.add.at(edges, block.ends[again], -1)
    row = np.repeat(np.arange(len(block)), np.diff(block.rows))
    used = (row[ORDER - 1 :] == row[:size]) & (np.cumsum(edges[:-1], dtype=np.int8)[ORDER - 1 :] == 0)
    return keys[used], row[:size][used]


def add_up(keys: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted different keys with their sums."""
    order = np.argsort(keys, kind="stable")
    keys, n = keys[order], n[order]
    first = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1]))) if len(keys) else np.zeros(0, np.int64)
    return keys[first], np.add.reduceat(n, first) if len(first) else n


def gather(pieces: Iterator[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """Add up many tables of keys and numbers, holding little more than the different keys."""
    held: list[tuple[np.ndarray, np.ndarray]] = []
    known = 0
    for piece in pieces:
        held.append(piece)
        if sum(len(keys) for keys, _ in held) > 2 * known + WAITING:
            held = [add_up(*(np.concatenate(x) for x in zip(*held)))]
            known = len(held[0][0])
    return add_up(*(np.concatenate(x) for x in zip(*held)))


def packed(values: np.ndarray) -> bytes:
    """Differences of 64-bit values, which are small for sorted keys, compressed."""
    return zlib.compress(np.diff(values.view(np.uint64), prepend=np.uint64(0)).tobytes(), 1)


def unpacked(column: pa.Array | pa.ChunkedArray) -> Iterator[np.ndarray]:
    return (np.cumsum(np.frombuffer(zlib.decompress(x.as_py()), np.uint64), dtype=np.uint64) for x in column)


def numbered(batches: Iterator[pa.RecordBatch], bounds: np.ndarray, shares: int) -> Iterator[pa.RecordBatch]:
    """Put the number of a part before the columns: a range of ids, or one of its shares by hash.

    Rows without an id are dealt out by the length of their text.
    """
    for batch in batches:
        ids = batch.column("doc_id")
        sizes = pc.fill_null(pc.binary_length(batch.column("text")), 0).to_numpy(False).astype(np.int64)
        known = ids.fill_null(0).to_numpy()
        part = np.where(ids.is_null().to_numpy(False), sizes % (len(bounds) + 1), np.searchsorted(bounds, known, "right"))
        part = part * shares + (mix(known.astype(np.uint64)) % np.uint64(shares)).astype(np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(part.astype(np.int64)), *batch.columns], ["part", *batch.schema.names])


def count_ngrams(batches: Iterator[pa.RecordBatch], shards: int) -> Iterator[pa.RecordBatch]:
    """The different n-grams of each part and model in a slice of a batch, packed by shard."""
    for batch in (part for batch in batches for part in slices(batch, "text", SLICE)):
        models = batch.column("model").dictionary_encode()
        names, parts = models.dictionary.to_pylist(), batch.column("part").to_numpy()
        pairs, group = np.unique(np.column_stack((parts, models.indices.to_numpy())), axis=0, return_inverse=True)
        group = group.ravel().astype(np.uint64) << KEY_BITS
        found = ((ngrams(block), block.first_row) for block in blocks(batch.column("text")))
        keys, n = gather(np.unique(keys | group[first + row], return_counts=True) for (keys, row), first in found)
        shard = mix(keys >> np.uint64(24) & np.uint64(0xFFFF)) % np.uint64(shards)
        label = (keys >> KEY_BITS) * np.uint64(shards) + shard
        order = np.argsort(label, kind="stable")
        keys, n, label = keys[order] & KEY, n[order], label[order]
        cuts = np.flatnonzero(np.diff(label, prepend=label[:1] + np.uint64(1)))
        spans = list(zip(cuts, [*cuts[1:], len(keys)]))
        own = [pairs[int(x) // shards] for x in label[cuts]]
        yield pa.RecordBatch.from_arrays(
            [
                pa.array([int(p) for p, _ in own], pa.int64()), pa.array([names[m] for _, m in own], pa.string()), pa.array((label[cuts] % np.uint64(shards)).astype(np.int32)),
                pa.array([packed(keys[a:b]) for a, b in spans], pa.binary()), pa.array([packed(n[a:b]) for a, b in spans], pa.binary()),
            ],
            ["part", "model", "shard", "keys", "n"],
        )


def sum_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for all rows of a shard, which are added up as they come."""
    names = []

    def pieces() -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for batch in batches:
            names[:] = [batch[c][:1] for c in ("part", "model", "shard")]
            yield from zip(unpacked(batch["keys"]), unpacked(batch["n"]))

    keys, n = gather(pieces())
    yield pa.RecordBatch.from_arrays([*names, *(pa.array([packed(x)], pa.binary()) for x in (keys, n))], ["part", "model", "shard", "keys", "n"])


def discounts(n: np.ndarray) -> np.ndarray:
    """What modified Kneser-Ney smoothing takes from each count."""
    of = np.maximum(np.bincount(np.minimum(n, 5), minlength=6), 1)
    y = of[1] / (of[1] + 2 * of[2])
    return np.array([0, *(np.clip(k - (k + 1) * y * of[k + 1] / of[k], 0.1, k - 0.1) for k in (1, 2, 3))])[np.minimum(n, 3)]


def bits_of(asked: np.ndarray, keys: np.ndarray, n: np.ndarray) -> np.ndarray:
    """Bits of the n-grams asked for, from the sorted n-grams of their shard.

    A shard has all n-grams whose two nearest context bytes it owns, so the
    shorter contexts down to these two are complete here.  Below them every byte
    is equally likely.
    """
    shorter = lambda x: x >> np.uint64(16) << np.uint64(8) | x & np.uint64(255)
    levels = []
    for _ in range(ORDER - 2):
        levels.append((asked, keys, n))
        asked, (keys, n) = shorter(asked), np.unique(shorter(keys), return_counts=True)
    p = np.full(len(asked), 1 / 256)
    for asked, keys, n in reversed(levels if len(keys) else []):
        cut = discounts(n)
        contexts, first = np.unique(keys >> np.uint64(8), return_index=True)
        total = np.add.reduceat(n, first)
        rest = np.add.reduceat(cut, first) / total
        context = np.minimum(np.searchsorted(contexts, asked >> np.uint64(8)), len(contexts) - 1)
        at = np.minimum(np.searchsorted(keys, asked), len(keys) - 1)
        own = np.where(keys[at] == asked, n[at] - cut[at], 0)
        p = np.where(contexts[context] == asked >> np.uint64(8), own / total[context] + rest[context] * p, p)
    return -np.log2(p).astype(np.float32)


def look_up(asked: pa.Table, counts: pa.Table) -> pa.Table:
    """The bits of each row's n-grams, all of one shard of one model."""
    none = np.zeros(0, np.uint64)
    seen, n = (np.concatenate([none, *unpacked(counts[c])]) for c in ("keys", "n"))
    keys = list(unpacked(asked["keys"]))
    bits = bits_of(np.concatenate([none, *keys]), *add_up(seen, n.view(np.int64)))
    ends = np.cumsum([0, *map(len, keys)])
    values = pa.array([bits[a:b].tobytes() for a, b in zip(ends, ends[1:])], pa.binary())
    return asked.select(["part", "model", "keys"]).append_column("bits", values)


def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The documents of each part in a batch as one compressed value."""
    options = pa.ipc.IpcWriteOptions(compression="zstd")
    for batch in batches:
        parts = batch.column("part").to_numpy()
        for part in np.unique(parts):
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(sink, batch.schema, options=options) as out:
                out.write_batch(batch.filter(pa.array(parts == part)))
            yield pa.RecordBatch.from_arrays([pa.array([part]), pa.array([sink.getvalue().to_pybytes()], pa.binary())], ["part", "documents"])


def score(documents: pa.Table, found: pa.Table) -> pa.Table:
    """Bits of every document of a part, from the bits of the part's n-grams."""
    number = {name: k for k, name in enumerate(dict.fromkeys(found["model"].to_pylist()))}
    keys = [own | np.uint64(number[m]) << KEY_BITS for m, own in zip(found["model"].to_pylist(), unpacked(found["keys"]))]
    keys, first = np.unique(np.concatenate([np.zeros(0, np.uint64), *keys]), return_index=True)
    bits, out = np.frombuffer(b"".join(found["bits"].to_pylist()), np.float32)[first], []
    for stream in documents["documents"].to_pylist():
        for batch in pa.ipc.open_stream(stream):
            own = np.array([number.get(m, 0) for m in batch.column("model").to_pylist()], np.uint64) << KEY_BITS
            for block in blocks(batch.column("text")):
                asked, row = ngrams(block)
                value = bits[np.searchsorted(keys, asked | own[block.first_row + row])] if len(asked) else np.zeros(0)
                columns = [batch.column(k).slice(block.first_row, len(block)) for k in ("doc_id", "lang", "trusted")]
                sums = [np.diff(block.bounds), np.bincount(row, minlength=len(block)), np.bincount(row, value, len(block))]
                out.append(pa.RecordBatch.from_arrays([*columns, *map(pa.array, sums)], ["doc_id", "lang", "trusted", "n_words", "n_grams", "bits"]))
    return pa.Table.from_batches(out)


def score_documents(texts: DataFrame, trusted: DataFrame) -> DataFrame:
    """Bits of every text under the model of its language, or of all trusted text if its language has none.

    Each half of the trusted documents is scored by the model of the other half:
    a model knows the texts it was made from too well to set a threshold by them.
    """
    known = texts.join(trusted, "doc_id", "left_semi").select(F.col("lang").alias("known_lang")).distinct()
    known = broadcast_if_small(store(known.withColumn("known", F.lit(True)), "trusted_languages"))
    half, lang = F.pmod(F.xxhash64("doc_id"), F.lit(2)), F.coalesce(F.concat(F.lit("="), "lang"), F.lit("null"))
    marked = texts.join(trusted.withColumn("trusted", F.lit(True)), "doc_id", "left").join(known, F.col("lang").eqNullSafe(F.col("known_lang")), "left")
    model = F.when(F.col("trusted"), F.concat((1 - half).cast("string"), lang)).when(F.col("known"), lang).otherwise("all")
    marked = marked.select("doc_id", "lang", F.coalesce("trusted", F.lit(False)).alias("trusted"), model.alias("model"), "text")

    schema = "part long, model string, shard int, keys binary, n binary"
    parts = -(-(texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // PART_BYTES)
    shards = min(max(SHARDS[0], parts // 64), SHARDS[1])
    counts = marked.where("trusted").select(half.alias("part"), lang.alias("model"), "text").mapInArrow(lambda batches: count_ngrams(batches, shards), schema)
    models = F.explode(F.array(F.concat(F.col("part").cast("string"), "model"), "model", F.lit("all")))
    counts = counts.groupBy("part", "model", "shard").applyInArrow(sum_counts, schema).select(models.alias("model"), "shard", "keys", "n")

    ranges = min(parts, RANGES)
    bounds = texts.agg(F.percentile_approx("doc_id", [k / ranges for k in range(1, ranges)], 20 * min(ranges, 10_000))).first()[0] if ranges > 1 else None
    bounds, shares = np.array(bounds or [], np.int64), max(1, -(-parts // RANGES))
    # Each PARTS parts ask a copy of the counts of their own, so no task's share grows with the corpus.
    crowd = F.floor(F.col("part") / PARTS)
    copies = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(len(bounds) * shares // PARTS + 1).cast("long")))
    asked = marked.mapInArrow(lambda batches: count_ngrams(numbered(batches, bounds, shares), shards), schema).drop("n")
    found = (
        asked.groupBy("model", "shard", crowd.alias("crowd"))
        .cogroup(counts.withColumn("crowd", copies).groupBy("model", "shard", "crowd"))
        .applyInArrow(look_up, "part long, model string, keys binary, bits binary")
    )
    documents = marked.mapInArrow(lambda batches: pack(numbered(batches, bounds, shares)), "part long, documents binary")
    return documents.groupBy("part").cogroup(found.groupBy("part")).applyInArrow(
        score, "doc_id long, lang string, trusted boolean, n_words long, n_grams long, bits double"
    )


def classify_quality(documents: DataFrame, labels: DataFrame, quantile: float = QUANTILE) -> DataFrame:
    """Perplexity per byte of every whole text, and whether it stays below its language's threshold.

    Trusted text is every document with ``quality`` 1 and without ``toxic`` 1 in
    ``labels``.  ``documents`` has ``doc_id``, ``text`` (null: empty) and
    ``lang``; other columns are ignored, and every input row gives one row with
    ``doc_id``, ``lang``, ``n_words``, ``perplexity``, ``threshold`` and ``kept``.

    A short text says little, so each is scored as if ``PRIOR_BYTES`` average
    bytes stood before it; an empty one is average and stays.  The threshold is
    the given quantile of the language's trusted documents; a language without
    any uses that of all.  Without trusted text at all, everything stays.
    """
    texts = documents.select(
        F.col("doc_id").cast("long").alias("doc_id"), F.col("lang").cast("string").alias("lang"), F.col("text").cast("string").alias("text")
    )
    trusted = labels.groupBy("doc_id").agg(F.min("quality").alias("quality"), F.max("toxic").alias("toxic"))
    trusted = trusted.where("quality = 1 and coalesce(toxic, 0) = 0 and doc_id is not null").select(F.col("doc_id").cast("long").alias("doc_id"))
    scored = store(score_documents(texts, broadcast_if_small(store(trusted, "trusted_ids"))), "text_bits")
    known = scored.where("trusted")
    mean = known.agg(F.try_divide(F.sum("bits"), F.sum("n_grams"))).first()[0] or 0.0
    value = (F.col("bits") + PRIOR_BYTES * mean) / (F.col("n_grams") + PRIOR_BYTES)
    at = F.percentile_approx(value, quantile, 100_000)
    overall = known.agg(at).first()[0]
    limits = store(known.groupBy(F.col("lang").alias("known_lang")).agg(at.alias("bound")), "quality_bounds")
    bound = F.coalesce("bound", F.lit(overall).cast("double"), F.lit(float("inf")))
    return scored.join(broadcast_if_small(limits), F.col("lang").eqNullSafe(F.col("known_lang")), "left").select(
        "doc_id", "lang", "n_words", F.pow(F.lit(2.0), value).alias("perplexity"), F.pow(F.lit(2.0), bound).alias("threshold"), (value <= bound).alias("kept")
    )


def good_documents(documents: DataFrame, labels: DataFrame, quantile: float = QUANTILE) -> DataFrame:
    """The documents that ``classify_quality`` keeps, with all their columns; rows without an id stay."""
    rejected = classify_quality(documents, labels, quantile).where("not kept and doc_id is not null").select("doc_id").distinct()
    rejected = store(rejected, "rejected_documents")
    return documents.join(broadcast_if_small(rejected), documents["doc_id"] == rejected["doc_id"], "left_anti")
