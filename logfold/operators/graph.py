"""Connected components of a bipartite graph, by min-label propagation with root hooking.

Edges link items (e.g. account keys) to attributes (e.g. client names). Labels
are items, and every item starts with itself as its label. In a round each
attribute takes the smallest label of its items, and each item the smallest
label of its attributes. The item's former label, its root, is offered that
label too, so that all items below the root follow at once; then each item takes
the label of its label. When no label changes, each item's label is the smallest
item of its component.

Every round is a few joins and grouped minima with map-side combine, so a
popular attribute is pre-aggregated before its shuffle. Lineage is cut after
every round with a reliable checkpoint under ``spark.checkpoint.dir``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logfold.operators.records import settled


def component_labels(edges: DataFrame, item: str, attribute: str) -> DataFrame:
    """Map each item of ``edges`` to the smallest item of its connected component.

    Returns ``item`` and ``label``. Labels only fall and every round lowers one
    until all are settled, so the loop always ends; hooking whole trees and
    jumping over labels keeps the rounds few for long chains in any numbering.
    """
    pairs = settled(edges.select(F.col(item).alias("_i"), F.col(attribute).alias("_a")).distinct())
    labels = pairs.select("_i").distinct().withColumn("_l", F.col("_i")).checkpoint()
    while True:
        attr_label = pairs.join(labels, "_i").groupBy("_a").agg(F.min("_l").alias("_n"))
        offered = pairs.join(attr_label, "_a").groupBy("_i").agg(F.min("_n").alias("_n")).join(labels, "_i")
        lowered = (offered.select("_i", F.least("_n", "_l").alias("_l"))
                   .union(offered.select(F.col("_l").alias("_i"), F.least("_n", "_l").alias("_l")))
                   .groupBy("_i").agg(F.min("_l").alias("_l")))
        hop = lowered.alias("x").join(lowered.alias("y"), F.col("x._l") == F.col("y._i")).select(
            F.col("x._i").alias("_i"), F.least(F.col("x._l"), F.col("y._l")).alias("_l"))
        new = (hop.join(labels.withColumnRenamed("_l", "_old"), "_i")
               .select("_i", "_l", (F.col("_l") < F.col("_old")).alias("_c")).checkpoint())
        if new.where(F.col("_c")).isEmpty():
            return new.select(F.col("_i").alias(item), F.col("_l").alias("label"))
        labels = new.select("_i", "_l")
