"""Connected components of a link table, in rounds of distributed minimum labels."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.session import checkpointed


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, label)`` for every node of ``links`` (``a``, ``b``, whole numbers), where
    ``label`` is the smallest node reachable.

    Every round a node offers the label of its label to its neighbours, to itself and to
    its own label's node, and takes the smallest offer, so distances halve; labels only
    fall, and an unchanged sum of labels ends the search. Each round is checkpointed.
    """
    both = checkpointed(links.select("a", "b").union(links.select("b", "a")).distinct())
    labels = checkpointed(both.groupBy(F.col("a").alias("node"))
                          .agg(F.least(F.min("b"), F.first("a")).alias("label")))
    total = F.sum(F.col("label").cast("decimal(38,0)"))
    before, now = None, labels.agg(total).first()[0]
    while now != before:
        upper = labels.select(F.col("node").alias("label"), F.col("label").alias("top"))
        raised = labels.join(upper, "label")
        heard = both.join(raised.select(F.col("node").alias("b"), "top"), "b")
        offers = (raised.select("node", "top")
                  .union(heard.select("a", "top"))
                  .union(heard.join(labels.withColumnRenamed("node", "a"), "a")
                         .select("label", "top")))
        labels = checkpointed(offers.groupBy("node").agg(F.min("top").alias("label")))
        before, now = now, labels.agg(total).first()[0]
    return labels
