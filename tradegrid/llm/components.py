"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradegrid.llm.tables import saved


def components(links: DataFrame) -> DataFrame:
    """``node, component``: the smallest node reachable from each node of ``a, b`` links.

    Every pass gives a node the smallest label around it and then that label's
    own label, so the number of passes grows with the logarithm of the longest
    path. Labels are a table written in each pass.
    """
    both = saved(links.select("a", "b").unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct(), "links")
    labels = saved(both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("low")).select("node", F.least("node", "low").alias("component")), "labels")
    while True:
        around = both.join(labels.withColumnRenamed("node", "b"), "b").groupBy(F.col("a").alias("node")).agg(F.min("component").alias("around"))
        lower = labels.join(around, "node").select("node", F.col("component").alias("old"), F.least("component", "around").alias("low"))
        of_label = labels.select(F.col("node").alias("low"), F.col("component").alias("lowest"))
        stepped = saved(lower.join(of_label, "low").select("node", "old", F.least("low", "lowest").alias("component")), "labels")
        labels = stepped.select("node", "component")
        if stepped.where("old <> component").isEmpty():
            return labels
