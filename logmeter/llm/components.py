"""Connected components of a large graph, by smallest labels."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def smallest_reachable(links: DataFrame) -> DataFrame:
    """For links ``(a, b)`` of long ids, the smallest id that each linked ``node`` reaches, as ``least``.

    Every round a node takes the smallest label among its neighbours, then
    that label's own label of the round before, so labels travel fast along
    chains. Each round is checkpointed to the shared folder. Needs a
    checkpoint folder; NULL ids must be left out before.
    """
    links = links.union(links.select("b", "a")).distinct().checkpoint()
    labels = links.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("least"))
    labels = labels.select("node", F.least("node", "least").alias("least")).checkpoint()
    changed = True
    while changed:
        near = (links.join(labels.select(F.col("node").alias("b"), "least"), "b")
                .groupBy(F.col("a").alias("node")).agg(F.min("least").alias("near")))
        stepped = labels.join(near, "node").select("node", F.col("least").alias("old"), F.least("least", "near").alias("via"))
        jump = labels.select(F.col("node").alias("via"), F.col("least").alias("least"))
        stepped = stepped.join(jump, "via").select("node", "least", (F.col("least") != F.col("old")).alias("moved"))
        stepped = stepped.checkpoint()
        changed = not stepped.where("moved").isEmpty()
        labels = stepped.drop("moved")
    return labels
