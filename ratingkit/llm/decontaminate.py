"""Find benchmark items in training documents.

An item is compared with windows of its own length.  Windows get a 64-bit
SimHash of their weighted word shingles; cut into one block more than the
radius, two fingerprints within the radius agree in a whole block, so a join on
blocks finds all of them.  An exact similarity of the weighted shingles decides.

Only windows that share a shingle with some item are looked at: any other has a
similarity of zero.  They are found by the runs of three words in a shared
shingle, with one join of all documents' runs against those of the benchmark,
which is broadcast if it is small.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratingkit.llm.tables import broadcast_if_small
from ratingkit.workspace import store

WIDTH = 5  # words of a shingle
ANCHOR = 3  # words of the runs by which windows are found
LEAST = 0.8
#: Similar windows differ in 10 of 64 bits on average; more than 20 are over three standard deviations away.
RADIUS = 20


def words(text: Column) -> Column:
    """Lower-case runs of letters and digits."""
    return F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda w: w != "")


def shingle(tokens: Column, k: Column, width: int) -> Column:
    return F.xxhash64(*(F.get(tokens, k + j) for j in range(width)))


def shingles(tokens: Column) -> Column:
    """Distinct shingles as hash and weight, the letters in them; fewer words than a shingle are one."""
    size = F.size(tokens)
    full = F.transform(
        F.slice(tokens, 1, F.greatest(size - (WIDTH - 1), F.lit(0))),
        lambda _, k: F.struct(
            shingle(tokens, k, WIDTH).alias("hash"), sum((F.length(F.get(tokens, k + j)) for j in range(WIDTH)), F.lit(0)).cast("long").alias("weight")
        ),
    )
    short = F.array(F.struct(F.xxhash64(F.array_join(tokens, " ")).alias("hash"), F.length(F.array_join(tokens, "")).cast("long").alias("weight")))
    return F.array_distinct(F.when(size >= WIDTH, full).otherwise(short))


def anchors_of(tokens: Column, width: int) -> tuple[Column]:
    """Every run of ``width`` words with its place, as columns ``at`` and ``run``."""
    shifted = [tokens if k == 0 else F.slice(tokens, k + 1, F.greatest(F.size(tokens) - k, F.lit(0))) for k in range(width)]
    return (F.posexplode(F.arrays_zip(*(x.alias(f"w{k}") for k, x in enumerate(shifted)))).alias("at", "run"),)


def hashed(width: int) -> Column:
    return F.xxhash64(*(f"run.w{k}" for k in range(width))).alias("hash")


def weight(items: Column) -> Column:
    return F.aggregate(items, F.lit(0).cast("long"), lambda total, s: total + s.weight)


def simhash(items: Column, total: Column) -> Column:
    """Bit k is set if the shingles with this bit have over half of the weight."""
    bit = lambda value, k: F.call_function("shiftrightunsigned", value, k).bitwiseAND(F.lit(1).cast("long"))

    def add(out: Column, k: Column) -> Column:
        part = F.aggregate(items, F.lit(0).cast("long"), lambda done, s: done + s.weight * bit(s.hash, k))
        return out.bitwiseOR(F.call_function("shiftleft", (2 * part > total).cast("long"), k))

    return F.aggregate(F.sequence(F.lit(0), F.lit(63)), F.lit(0).cast("long"), add)


def blocks(fingerprint: Column) -> Column:
    """``RADIUS + 1`` numbered pieces of a fingerprint."""
    edges = [64 * k // (RADIUS + 1) for k in range(RADIUS + 2)]
    return F.array(
        *(
            F.shiftrightunsigned(fingerprint, lo).bitwiseAND(F.lit((1 << (hi - lo)) - 1)) + F.lit(k << 8)
            for k, (lo, hi) in enumerate(zip(edges, edges[1:]))
        )
    )


def fingerprinted(df: DataFrame) -> DataFrame:
    """Add shingles, their weight and the fingerprint of the column ``tokens``."""
    df = df.withColumn("shingles", shingles(F.col("tokens"))).withColumn("weight", weight(F.col("shingles")))
    return df.withColumn("fingerprint", simhash(F.col("shingles"), F.col("weight")))


def with_row(documents: DataFrame) -> DataFrame:
    return documents.withColumn("row", F.xxhash64("doc_id", "text"))


def find_leaks(documents: DataFrame, benchmark: DataFrame, least: float = LEAST) -> DataFrame:
    """Where documents hold benchmark items.

    Reads ``doc_id`` and ``text`` of ``documents`` and ``item_id`` and ``text``
    of ``benchmark``; other columns are ignored.  Case, punctuation and spacing
    do not matter.  Null texts, and texts without a letter or digit, match
    nothing.  Returns one row per document and item with ``row`` (a hash of the
    document's id and text), ``doc_id``, ``item_id``, ``first_word`` (from 0),
    ``n_words`` and ``similarity`` of the best window; repeated rows and items
    count once.
    """
    spark = documents.sparkSession
    texts = with_row(documents.select("doc_id", F.col("text").cast("string").alias("text"))).where("text is not null")
    items = benchmark.select("item_id", words(F.col("text").cast("string")).alias("tokens")).where("size(tokens) > 0").distinct()
    items = store(fingerprinted(items).withColumn("n_words", F.size("tokens")), "benchmark_items")
    width = F.least(F.col("n_words"), F.lit(ANCHOR))
    anchors = [
        (row.width, items.where(width == row.width).select("item_id", "n_words", *anchors_of(F.col("tokens"), row.width)))
        for row in items.select(width.alias("width")).distinct().collect()
    ]
    tokens = texts.select("row", words(F.col("text")).alias("tokens")).withColumn("size", F.size("tokens"))
    start = F.col("at") - F.col("item_at")
    hits = [
        tokens.select("row", "size", *anchors_of(F.col("tokens"), size))
        .select("row", "size", "at", hashed(size))
        .join(broadcast_if_small(store(own.select("item_id", "n_words", F.col("at").alias("item_at"), hashed(size)), "benchmark_anchors")), "hash")
        .groupBy("row", "size", "item_id", "n_words", start.alias("start"))
        # A shared shingle holds this many anchors in a row.
        .agg(F.count("*").alias("n"))
        .where(F.col("n") > F.least(F.col("n_words"), F.lit(WIDTH)) - size)
        for size, own in anchors
    ]
    starts = reduce(DataFrame.union, hits, spark.createDataFrame([], "row long, size int, item_id long, n_words int, start int, n long"))
    first = F.greatest(F.lit(0), F.least(F.col("start"), F.col("size") - F.col("n_words")))
    starts = starts.select("row", "n_words", first.alias("first_word")).distinct()
    starts = broadcast_if_small(store(starts, "item_windows"))
    window = F.slice(words(F.col("text")), F.col("first_word") + 1, F.col("n_words"))
    windows = texts.join(starts, "row").select("row", "doc_id", "n_words", "first_word", window.alias("tokens"))
    windows = store(fingerprinted(windows).drop("tokens"), "window_fingerprints")

    pieces = lambda df, column="fingerprint": df.withColumn("block", F.explode(blocks(F.col(column))))
    own = items.select("item_id", "n_words", "fingerprint", F.col("shingles").alias("item_shingles"), F.col("weight").alias("item_weight"))
    near = (
        pieces(windows.select("row", "first_word", "n_words", "fingerprint"))
        .join(pieces(own.select("item_id", "n_words", F.col("fingerprint").alias("other")), "other"), ["n_words", "block"])
        .where(F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("other"))) <= RADIUS)
        .select("row", "first_word", "n_words", "item_id")
        .distinct()
    )
    common = weight(F.array_intersect("shingles", "item_shingles"))
    return (
        near.join(windows, ["row", "first_word", "n_words"])
        .join(own.drop("fingerprint"), ["item_id", "n_words"])
        .withColumn("similarity", common / (F.col("weight") + F.col("item_weight") - common))
        .where(F.col("similarity") >= least)
        .groupBy("row", "doc_id", "item_id")
        .agg(F.max(F.struct("similarity", (-F.col("first_word")).alias("before"), "n_words")).alias("best"))
        .select("row", "doc_id", "item_id", (-F.col("best.before")).alias("first_word"), "best.n_words", "best.similarity")
    )


def without_leaks(documents: DataFrame, benchmark: DataFrame, least: float = LEAST) -> DataFrame:
    """The documents that hold no benchmark item, with all their columns."""
    leaks = broadcast_if_small(store(find_leaks(documents, benchmark, least).select("row").distinct(), "leaking_rows"))
    row = F.xxhash64(documents["doc_id"], documents["text"])
    return documents.join(leaks, row == leaks["row"], "left_anti")
