"""How five text filters interact when they are applied one after another, in every possible order.

A document is removed by the first filter of an order that it fails.  So all
documents that fail the same filters leave at the same step of every order, and
the orders that begin alike are neighbours in alphabetical order: a removal
covers intervals of order ranks.  Each count is added where an interval begins
and taken off behind its end; running sums over the 120 ranks then give the
totals of every order at once.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import permutations
from math import factorial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ratingkit.llm.tables import GAP, broadcast_if_small
from ratingkit.workspace import store

FILTERS = "ABCDE"
ORDERS = ["".join(order) for order in permutations(FILTERS)]
REPEATED = 1 << FILTERS.index("E")


def failed_filters(text: Column) -> Column:
    """A bit for each of the filters A to D that a text fails.

    A: under 100 words; B: under 80 % of the words differ; C: over 10 % capital
    letters; D: a sign that prose does not use.
    """
    trimmed = F.btrim(text, F.lit(" \t\n\x0b\x0c\r"))
    words = F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, GAP))
    capitals = F.length(F.regexp_replace(text, "[^A-Z]++", ""))
    checks = (
        F.size(words) < 100,
        100 * F.size(F.array_distinct(words)) < 80 * F.size(words),
        100 * capitals.cast("long") > 10 * F.length(text).cast("long"),
        text.rlike("[#$%&*|]"),
    )
    return sum((F.when(check, 1 << k).otherwise(0) for k, check in enumerate(checks)), F.lit(0))


def first_rank(beginning: tuple[str, ...]) -> int:
    """Rank of the first order with this beginning: its Lehmer digits, each worth the orders of what follows it."""
    later = lambda k: [x for x in FILTERS if x not in beginning[:k] and x < beginning[k]]
    return sum(len(later(k)) * factorial(len(FILTERS) - 1 - k) for k in range(len(beginning)))


def removals(mask: int) -> Iterator[tuple[int, int, int]]:
    """Step, first rank and rank behind the last, for documents that fail the filters of ``mask``."""
    failed = {x for k, x in enumerate(FILTERS) if mask >> k & 1}
    for step in range(1, len(FILTERS) + 1):
        for beginning in permutations(FILTERS, step):
            if beginning[-1] in failed and not failed & set(beginning[:-1]):
                yield step, first_rank(beginning), first_rank(beginning) + factorial(len(FILTERS) - step)


def removal_changes(spark: SparkSession) -> DataFrame:
    """Where counts are added (``sign`` 1) and taken off (-1), for each of the 31 ways to fail."""
    rows = [
        f"({mask}, {step}, {rank}, {sign})"
        for mask in range(1, 1 << len(FILTERS))
        for step, begin, end in removals(mask)
        for rank, sign in ((begin, 1), (end, -1))
        if rank < len(ORDERS)
    ]
    return spark.sql(f"SELECT * FROM VALUES {', '.join(rows)} AS changes(mask, step, rank, sign)")


def failure_counts(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Documents by ``part`` and failed filters (``mask``): ``n``, and how many are labelled good or toxic."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    rows = documents.select(
        F.col("doc_id").cast("long").alias("id"),
        F.coalesce(F.col("lang").cast("string"), F.lit("")).alias("part"),
        failed_filters(text).alias("mask"),
        F.unhex(F.sha2(text, 256)).alias("digest"),
    )
    rows = store(rows, "filter_checks")
    # A text's documents meet only in partial aggregates; the join is by document, so no frequent text gathers in a task.
    firsts = rows.groupBy("digest").agg(F.min("id").alias("id")).where("id is not null").withColumn("first", F.lit(True))
    judged = labels.groupBy(F.col("doc_id").cast("long").alias("id")).agg(
        F.max((F.col("quality") == 1).cast("long")).alias("good"), F.max((F.col("toxic") == 1).cast("long")).alias("toxic")
    )
    judged = broadcast_if_small(store(judged.where("id is not null and (good = 1 or toxic = 1)"), "judged_documents"))
    again = F.when(F.col("first").isNull() & F.col("id").isNotNull(), REPEATED).otherwise(0)
    return (
        rows.join(firsts, ["id", "digest"], "left")
        .join(judged, "id", "left")
        .groupBy("part", (F.col("mask") + again).alias("mask"))
        .agg(F.count("*").alias("n"), F.coalesce(F.sum("good"), F.lit(0)).alias("good"), F.coalesce(F.sum("toxic"), F.lit(0)).alias("toxic"))
    )


def audit_filters(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """What every filter removes at every step of every order, per language.

    Reads ``doc_id``, ``text`` (null: empty) and ``lang`` (null: an empty
    string), and from ``labels`` ``doc_id``, ``quality`` and ``toxic``; other
    columns are ignored.  Filter E fails documents whose text is that of one with
    a smaller id.  Rows that repeat an id count as documents of their own, none
    before the other; rows without an id never fail E.  A document counts as good
    or toxic if any of its labels says so.  No documents give no rows.

    Returns one row per ``part``, ``filter_order`` and ``step``, with document
    counts: ``kept`` after the step; ``removed`` by it; ``redundant``, failing its
    filter but removed before; ``unique_fails``, failing no other filter;
    ``good_lost`` and ``toxic_lost`` among the removed; and ``shapley``, what the
    filter removes in all orders together.
    """
    counts = store(failure_counts(documents, labels), "failure_counts")
    columns = ("n", "good", "toxic")
    changes = counts.join(F.broadcast(removal_changes(documents.sparkSession)), "mask")
    changes = changes.groupBy("part", "step", "rank").agg(*(F.sum(F.col(c) * F.col("sign")).alias(c) for c in columns))

    # Per part: all documents, those that fail each filter, and those that fail it alone.
    fails = lambda k: F.sum(F.when(F.col("mask").bitwiseAND(1 << k) != 0, F.col("n")).otherwise(0))
    alone = lambda k: F.sum(F.when(F.col("mask") == 1 << k, F.col("n")).otherwise(0))
    every = range(len(FILTERS))
    parts = counts.groupBy("part").agg(F.sum("n").alias("all"), F.array(*map(fails, every)).alias("fails"), F.array(*map(alone, every)).alias("alone"))
    grid = parts.select("*", F.posexplode(F.lit(ORDERS)).alias("rank", "filter_order")).withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(len(FILTERS)))))

    running = Window.partitionBy("part", "step").orderBy("rank")
    so_far = Window.partitionBy("part", "rank").orderBy("step")
    number = F.instr(F.lit(FILTERS), F.col("filter"))
    return (
        grid.join(changes, ["part", "step", "rank"], "left")
        .withColumns({c: F.sum(F.coalesce(c, F.lit(0))).over(running) for c in columns})
        .withColumn("filter", F.substring("filter_order", F.col("step"), F.lit(1)))
        .select(
            "part", "filter_order", "step",
            (F.col("all") - F.sum("n").over(so_far)).alias("kept"),
            F.col("n").alias("removed"),
            (F.element_at("fails", number) - F.col("n")).alias("redundant"),
            F.element_at("alone", number).alias("unique_fails"),
            F.col("good").alias("good_lost"),
            F.col("toxic").alias("toxic_lost"),
            F.sum("n").over(Window.partitionBy("part", "filter")).alias("shapley"),
        )
    )
