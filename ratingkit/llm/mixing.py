"""Mix sources to target weights along a training curriculum.

A source's weight decides how many words it gives in all.  Its schedule decides
when: training is divided into equal phases, and a source is used faster or
slower in each.  Integrating the schedule gives the words that a source must
have supplied by any moment; inverting it gives the moment at which a document
is due.  Documents stand in their source in a hashed order that every rerun
repeats.
"""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratingkit.llm.tables import GAP, broadcast_if_small
from ratingkit.workspace import store

WEIGHTS = (5, 2, 1)
#: Speed of use in each phase, for the sources of each weight: heavy ones first, light ones late.
PHASES = ((1.5, 1.0, 0.5), (1.0, 1.0, 1.0), (0.5, 1.0, 1.5))
SHARE = 1.5
MOST_COPIES = 2
BUCKET_ROWS = 50_000


def word_count(text: Column) -> Column:
    trimmed = F.btrim(F.coalesce(text, F.lit("")), F.lit(" \t\n\x0b\x0c\r"))
    return F.when(trimmed == "", 0).otherwise(F.size(F.split(trimmed, GAP))).cast("long")


def source_targets(sizes: DataFrame, weights=WEIGHTS, share: float = SHARE, most: float = MOST_COPIES) -> DataFrame:
    """One row per source with its weight tier and the words it should give.

    Sources in code point order, null last, take the weights in turn.  No target
    exceeds ``most`` times the source's size; what is cut off goes to the others
    by weight, until none exceeds it.  That is one common level for all sources
    below their bound, found from running sums over the order in which they
    reach it.
    """
    tier = F.pmod(F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1, F.lit(len(weights)))
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("rows"))
    sources = sources.withColumn("tier", tier).withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), F.col("tier") + 1).cast("double"))
    bound = F.col("source_size") * float(most)
    everything = Window.partitionBy(F.lit(0))
    order = everything.orderBy(bound / F.col("weight"), F.col("source").asc_nulls_last())
    before, rest = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(0, Window.unboundedFollowing)
    wanted = F.sum("source_size").over(everything) * share
    level = (wanted - F.coalesce(F.sum(bound).over(before), F.lit(0.0))) / F.sum("weight").over(rest)
    full = bound / F.col("weight") <= F.col("level")
    common = (F.col("wanted") - F.sum(F.when(full, bound).otherwise(0.0)).over(everything)) / F.sum(F.when(~full, F.col("weight"))).over(everything)
    return (
        sources.withColumns({"wanted": wanted, "level": level})
        .withColumn("common", common)
        .select("source", "source_size", "rows", "tier", F.when(full, bound).otherwise(F.col("weight") * F.col("common")).alias("target"))
        .withColumn("id", F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())))
    )


def due(used: Column, tier: Column, phases=PHASES) -> Column:
    """The moment of training, from 0 to 1, at which a source has given the part ``used`` of its words."""
    moment = F.lit(None).cast("double")
    for k, speeds in enumerate(phases):
        ends = [x / sum(speeds) for x in accumulate(speeds)]
        passed = sum(
            (F.greatest(F.lit(0.0), F.least(F.lit(1.0), (used - lo) / (hi - lo))) for lo, hi in zip([0.0, *ends], ends) if hi > lo), F.lit(0.0)
        )
        moment = F.when(tier == k, passed / len(speeds)).otherwise(moment)
    return moment


def mix_sources(documents: DataFrame, weights=WEIGHTS, phases=PHASES, share: float = SHARE, most: int = MOST_COPIES) -> DataFrame:
    """Say how often and when each document is used, sorted by its first use.

    Reads ``doc_id``, ``source`` and ``text``; other columns are ignored.  A
    document's size is its number of words (null text: 0).  Each source gives
    its documents ``floor(target / size)`` times, and some once more, chosen so
    that the words taken come as near to the target as whole documents allow.

    Returns one row per input row: ``doc_id``, ``source``, ``size``,
    ``source_size``, ``target`` (of the source), ``taken`` (words, repeats
    counted) and ``positions`` (one moment between 0 and 1 per use, ascending).
    """
    sizes = documents.select("doc_id", "source", word_count(F.col("text").cast("string")).alias("size"))
    sizes = store(sizes.withColumn("key", F.xxhash64("doc_id", "source", "size")), "document_sizes")
    sources = store(source_targets(sizes, weights, share, most), "source_targets")
    named = broadcast_if_small(sources.withColumnRenamed("source", "named"))
    place = (F.col("key") / 2.0**64 + 0.5) * F.ceil(F.col("rows") / BUCKET_ROWS)
    rows = sizes.join(named, F.col("source").eqNullSafe(F.col("named"))).drop("named").withColumn("bucket", F.floor(place))

    # Running words of each source: of the buckets before, and inside a bucket of bounded size.
    earlier = Window.partitionBy("id").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    buckets = rows.groupBy("id", "bucket").agg(F.sum("size").alias("n")).select("id", "bucket", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("start"))
    inside = Window.partitionBy("id", "bucket").orderBy("key", "doc_id", "size").rowsBetween(Window.unboundedPreceding, 0)
    ratio = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    rows = (
        rows.withColumn("upto", F.sum("size").over(inside))
        .join(buckets, ["id", "bucket"])
        .withColumns({"before": F.col("start") + F.col("upto") - F.col("size"), "passes": F.floor(ratio)})
        .withColumn("open", F.col("target") - F.col("passes") * F.col("source_size"))
        .withColumn("again", (F.col("before") + F.col("size") / 2 <= F.col("open")) & (F.col("open") > 0))
        .select("doc_id", "source", "size", "key", "id", "tier", "source_size", "target", "passes", "before", "open", "again")
    )
    rows = store(rows, "document_uses")

    # One document more or less brings a source nearer to its target than half a document.
    missing = rows.groupBy("id").agg((F.first("open") - F.sum(F.when(F.col("again"), F.col("size")).otherwise(0))).alias("missing"))
    missing = broadcast_if_small(store(missing, "missing_words"))
    off = F.abs(F.col("size") - F.abs("missing"))
    swap = (
        rows.join(missing, "id")
        .where((F.col("again") == (F.col("missing") < 0)) & (off < F.abs("missing")) & (F.col("open") > 0))
        .groupBy("id")
        .agg(F.min(F.struct(off.alias("off"), "key", "doc_id")).alias("swap"))
        .select("id", F.col("swap.key").alias("swap_key"), F.col("swap.doc_id").alias("swap_doc"))
    )
    changed = F.col("swap_key").isNotNull() & (F.col("key") == F.col("swap_key")) & F.col("doc_id").eqNullSafe(F.col("swap_doc"))
    copies = F.col("passes") + (F.col("again") != F.coalesce(changed, F.lit(False))).cast("int")
    used = lambda k: F.least(F.lit(1.0), (k * F.col("source_size") + F.col("before")) / F.col("target"))
    moments = [F.when(F.col("copies") > k, due(used(F.lit(k)), F.col("tier"), phases)) for k in range(most)]
    return (
        rows.join(broadcast_if_small(store(swap, "swapped_documents")), "id", "left")
        .withColumn("copies", copies)
        .select(
            "doc_id", "source", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"),
            F.array_compact(F.array(*moments)).alias("positions"),
        )
        .orderBy(F.try_element_at("positions", F.lit(1)).asc_nulls_last(), "doc_id")
    )


def training_order(documents: DataFrame, **options) -> DataFrame:
    """The documents in the order in which training uses them, each as often as the mix takes it, with all their columns.

    ``options`` are those of ``mix_sources``.  Rows that repeat a ``doc_id`` are used alike.
    """
    uses = mix_sources(documents, **options).groupBy(F.col("doc_id").alias("used")).agg(F.max("positions").alias("used_at"))
    uses = broadcast_if_small(store(uses, "document_positions"))
    columns = [documents[c] for c in documents.columns]
    return (
        documents.join(uses, documents["doc_id"].eqNullSafe(uses["used"]))
        .select(*columns, F.explode(uses["used_at"]).alias("mixed_at"))
        .repartitionByRange("mixed_at")
        .sortWithinPartitions("mixed_at", documents["doc_id"])
        .drop("mixed_at")
    )
