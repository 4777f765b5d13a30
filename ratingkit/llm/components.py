"""Connected components of a link table, with its rounds written to shared storage."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratingkit.workspace import store


def components(links: DataFrame) -> DataFrame:
    """Smallest id reachable from every linked id.

    ``links`` has columns ``a`` and ``b``, in any direction, repeats allowed;
    an empty table gives an empty result.  Returns ``id`` and ``label``.

    Each round gives an id the smallest label among its neighbours and then
    the label of that label, so stars settle in one round and chains in a
    number of rounds near the logarithm of their length.  Hot ids are safe:
    minima are combined before the shuffle, and joins can split their keys.
    """
    both = store(
        links.select(F.col("a").alias("id"), F.col("b").alias("near"))
        .union(links.select("b", "a"))
        .where("id != near")
        .distinct(),
        "links",
    )
    labels = store(both.groupBy("id").agg(F.min("near").alias("near")).select("id", F.least("id", "near").alias("label")), "labels")
    while True:
        nearest = (
            both.join(labels.select(F.col("id").alias("near"), "label"), "near")
            .select("id", "label")
            .union(labels)
            .groupBy("id")
            .agg(F.min("label").alias("label"))
        )
        jump = labels.select(F.col("id").alias("label"), F.col("label").alias("further"))
        after = nearest.join(jump, "label", "left").select("id", F.least("label", "further").alias("label"))
        after = store(after, "labels")
        changed = after.join(labels.withColumnRenamed("label", "old"), "id").where("label != old")
        labels = after
        if changed.isEmpty():
            return labels
