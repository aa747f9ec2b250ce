"""What the combined network's weights and kinds of evidence are worth.

:func:`network_backbone` keeps the pairs that stand out for one of their genes,
:func:`evidence_weights` learns how well each kind of network predicts the links of
a trusted kind.
"""

from __future__ import annotations

from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edgeweave.operators.graph import combined_network, with_pair


def positive_pairs(records: DataFrame) -> DataFrame:
    """The combined network as a weighted graph: lo, hi and weight, for pairs that weigh more than nothing."""
    return combined_network(records).where("total_weight > 0").select("lo", "hi", F.col("total_weight").alias("weight"))


def both_ways(pairs: DataFrame) -> DataFrame:
    """Each pair once for either gene: gene, partner, weight."""
    ends = F.array(F.struct(F.col("lo").alias("gene"), F.col("hi").alias("partner")), F.struct(F.col("hi").alias("gene"), F.col("lo").alias("partner")))
    return pairs.select(F.explode(ends).alias("e"), "weight").select("e.*", "weight")


def network_backbone(records: DataFrame, level: float = 0.05) -> DataFrame:
    """Pairs whose weight is a surprisingly large part of all that one of their genes has.

    If a gene's weight were spread over its k pairs at random, a share of at least
    s would come up with probability (1 - s) ** (k - 1) (the disparity filter of
    Serrano, Boguna and Vespignani, PNAS 2009). ``significance`` is the smaller of a
    pair's two values; pairs below ``level`` stay. A gene's only pair never stands
    out for that gene. Each gene's totals are combined before they are shuffled
    and joined back, so a hub's pairs never meet in one task.
    """
    pairs = positive_pairs(records)
    totals = both_ways(pairs).groupBy("gene").agg(F.count(F.lit(1)).alias("k"), F.sum("weight").alias("total"))

    def chance(side: str):
        return F.when(F.col(f"k_{side}") == 1, 1.0).otherwise(F.pow(1 - F.col("weight") / F.col(f"total_{side}"), F.col(f"k_{side}") - 1))

    for side in ("lo", "hi"):
        pairs = pairs.join(totals.select(F.col("gene").alias(side), F.col("k").alias(f"k_{side}"), F.col("total").alias(f"total_{side}")), side)
    found = pairs.select("lo", "hi", F.col("weight").alias("total_weight"), F.least(chance("lo"), chance("hi")).alias("significance"))
    return found.where(F.col("significance") < level)


def evidence_weights(records: DataFrame, catalog: DataFrame, target: str = "Pathway", penalty: float = 1.0) -> DataFrame:
    """How much each network of a kind adds to the chance that a pair is linked in the ``target`` kind.

    A ridge regression over all gene pairs that a network of another kind holds: what is
    predicted is 1 if a target network holds the pair too, else 0, from the number of
    networks of each kind. Spark adds up the products of all columns, whole numbers
    that are exact; the driver solves one equation per kind in the catalog. A kind
    without pairs has coefficient 0. Directions, repeats and weights don't matter.
    """
    held = with_pair(records.where("gene_a <> gene_b and network_group_name is not null")).select("lo", "hi", "network_group_name", "file_name")
    counts = held.repartition("lo", "hi").distinct().groupBy("lo", "hi", "network_group_name").agg(F.count(F.lit(1)).alias("x"))
    other = F.col("network_group_name") != target
    # As many entries at most as the catalog has kinds.
    pairs = counts.groupBy("lo", "hi").agg(
        F.sort_array(F.collect_list(F.when(other, F.struct(F.col("network_group_name").alias("kind"), "x")))).alias("kinds"),
        F.max((~other).cast("long")).alias("y"),
    ).where(F.size("kinds") > 0)
    # Pairs with the same numbers count together: one pass over the records serves all sums.
    rows = pairs.groupBy("kinds", "y").agg(F.count(F.lit(1)).alias("n")).persist()
    try:
        n = F.col("n")
        sums = rows.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n"), F.sum(n * F.col("y")).alias("y")).first()
        single = rows.select("n", "y", F.explode("kinds").alias("a"), "kinds")
        of_kind = single.groupBy("a.kind").agg(F.sum("n").alias("pairs"), F.sum(n * F.col("a.x")).alias("x"), F.sum(n * F.col("a.x") * F.col("y")).alias("xy")).collect()
        products = single.select("n", "a", F.explode("kinds").alias("b")).groupBy(F.col("a.kind").alias("a"), F.col("b.kind").alias("b"))
        products = {(r.a, r.b): r.xx for r in products.agg(F.sum(n * F.col("a.x") * F.col("b.x")).alias("xx")).collect()}
    finally:
        rows.unpersist()

    kinds = {r.kind: r for r in of_kind}
    names = sorted(kinds)
    matrix, right = np.zeros((len(names), len(names))), np.zeros(len(names))
    for (i, a), (j, b) in combinations_with_replacement(enumerate(names), 2):
        # Centred sums of products, from whole numbers of any size.
        matrix[i, j] = matrix[j, i] = (sums.n * products.get((a, b), 0) - kinds[a].x * kinds[b].x) / sums.n
    for i, a in enumerate(names):
        right[i] = (sums.n * kinds[a].xy - kinds[a].x * sums.y) / sums.n
    found = dict(zip(names, np.linalg.solve(matrix + penalty * np.eye(len(names)), right).tolist())) if names else {}
    listed = catalog.where(F.col("network_group_name").isNotNull() & (F.col("network_group_name") != target)).select("network_group_name").distinct().collect()
    out = [(r[0], kinds[r[0]].pairs if r[0] in kinds else 0, found.get(r[0], 0.0)) for r in listed]
    return records.sparkSession.createDataFrame(out, "network_group_name string, pairs bigint, coefficient double")
