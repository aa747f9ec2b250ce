"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edgeweave.llm.common import stored


def components(links: DataFrame) -> DataFrame:
    """(v, component) for every v in ``links`` (a, b); component is its smallest member.

    Every round each vertex takes the smallest label among its neighbours, then
    the label of that label, which halves long chains. Labels are combined
    before they are shuffled, so a vertex with very many links gathers only
    one row from each task.
    """
    both = stored(links.select("a", "b").unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct(), "links")
    labels = stored(both.groupBy(F.col("a").alias("v")).agg(F.min("b").alias("least")).select("v", F.least("v", "least").alias("component")), "labels")
    while True:
        near = both.join(labels.withColumnRenamed("v", "b"), "b").groupBy(F.col("a").alias("v")).agg(F.min("component").alias("near"))
        low = labels.join(near, "v").select("v", F.col("component").alias("old"), F.least("component", "near").alias("component"))
        up = labels.select(F.col("v").alias("component"), F.col("component").alias("up"))
        nxt = stored(low.join(up, "component", "left").select("v", "old", F.coalesce(F.least("component", "up"), F.col("component")).alias("component")), "labels")
        if not nxt.where("old <> component").limit(1).count():
            return nxt.select("v", "component")
        labels = nxt.select("v", "component")
