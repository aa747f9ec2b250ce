"""Communities of the combined network: genes more tightly linked to each other than to the rest.

A division is measured by its modularity: the share of weight inside communities
less the share expected if links kept only their genes' total weights. Genes move
between communities while that gains; then each community becomes one node of a
smaller graph and the same starts again (Blondel et al., "Fast unfolding of
communities in large networks", 2008), here with many moves at once. Two
neighbours that swapped places at the same time would gain nothing, so only a
changing half of the nodes may move in a round, and a round that lowers the
modularity is undone.

The links are dealt out by node once and kept there. In every round the labels,
one row per node, come to them, so no link moves again.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from edgeweave.operators.evidence import both_ways, positive_pairs
from edgeweave.session import bounded, fixed_layout, shared_dir

# Modularity that two rounds must gain for another two, and a whole level for another level.
# Late rounds gain little; the next level makes the same moves on a far smaller graph.
ROUND_GAIN = 1e-2
LEVEL_GAIN = 1e-3


def _total(links: DataFrame) -> float:
    """Twice the weight of all pairs. Links (a, b, weight) hold each pair both ways; what lies inside a node links it to itself."""
    return links.agg(F.sum("weight")).first()[0] or 0.0


def _ends(links: DataFrame, labels: DataFrame, nodes: int | None = None) -> DataFrame:
    """Links with the labels of both ends, x and y. ``labels`` holds (node, label), ``nodes`` rows at most."""
    a, b = (bounded(labels.select(F.col("node").alias(end), F.col("label").alias(name)), rows=nodes) for end, name in (("a", "x"), ("b", "y")))
    return links.join(a, "a").join(b, "b")


def _modularity(links: DataFrame, labels: DataFrame, total: float, nodes: int | None = None) -> float:
    per = _ends(links, labels, nodes).groupBy("x").agg(F.sum(F.when(F.col("x") == F.col("y"), F.col("weight")).otherwise(0.0)).alias("inside"), F.sum("weight").alias("all"))
    return per.agg(F.sum(F.col("inside") / total - F.pow(F.col("all") / total, 2))).first()[0]


def modularity(pairs: DataFrame, communities: DataFrame) -> float:
    """The modularity of communities (gene, community) of a weighted graph (lo, hi, weight); 0 without weight."""
    links = both_ways(pairs).toDF("a", "b", "weight")
    total = _total(links)
    return _modularity(links, communities.toDF("node", "label"), total) if total else 0.0


def _move(links: DataFrame, labels: DataFrame, total: float, turn: int, nodes: int) -> DataFrame:
    """Labels after every node whose turn it is has gone where it gains most, ties to the smaller label."""
    sizes = labels.groupBy("label").agg(F.sum("strength").alias("size"))
    own = labels.join(bounded(sizes, rows=nodes), "label").select(F.col("node").alias("a"), F.col("label").alias("own"), "strength", F.col("size").alias("own_size"))
    near = labels.select(F.col("node").alias("b"), "label")

    def offer(label: str, others: Column, weight: Column) -> Column:
        # Rounded, so that sums taken in another order choose alike.
        loss = F.round((F.col("strength") * others / total - weight) / total, 12)
        return F.struct(loss.alias("loss"), F.col(label).alias("label"))

    # A node's links to one community are added up before anything else meets.
    to = links.where("a <> b").join(bounded(near, rows=nodes), "b").groupBy("a", "label").agg(F.sum("weight").alias("weight"))
    offers = to.join(bounded(own, rows=nodes), "a").join(bounded(sizes, rows=nodes), "label")
    others = F.col("size") - F.when(F.col("label") == F.col("own"), F.col("strength")).otherwise(0.0)
    best = offers.groupBy("a").agg(F.min(offer("label", others, F.col("weight"))).alias("best"))
    # Staying is an offer too, also for a node without links into its own community.
    stay = offer("own", F.col("own_size") - F.col("strength"), F.lit(0.0))
    its_turn = F.pmod(F.xxhash64("a", F.lit(turn // 2)), F.lit(2)) == turn % 2
    label = F.when(its_turn, F.least("best", stay)["label"]).otherwise(F.col("own"))
    return own.join(best, "a", "left").select(F.col("a").alias("node"), label.alias("label"), "strength")


def _kept(links: DataFrame) -> DataFrame:
    """Links (a, b, weight) dealt out by a and kept so; grouping them by a and more moves nothing."""
    with fixed_layout(links.sparkSession):
        kept = links.repartition("a").persist(StorageLevel.MEMORY_AND_DISK)
        kept.count()
    return kept


def gene_communities(records: DataFrame) -> DataFrame:
    """Each gene's community, named by its smallest gene, and ``inside``, the share of the gene's weight that stays in it.

    Covers the genes of pairs with a total weight above 0. Every round reads and
    writes checkpoints in the shared folder. Only totals reach the driver.
    """
    shared_dir(records.sparkSession)
    links = first = _kept(both_ways(positive_pairs(records)).toDF("a", "b", "weight"))
    try:
        total = _total(links)
        members = links.select(F.col("a").alias("gene")).distinct().withColumn("node", F.col("gene")).checkpoint()
        genes = nodes = members.count()
        while total:
            labels = links.groupBy(F.col("a").alias("node")).agg(F.sum("weight").alias("strength")).select("node", F.col("node").alias("label"), "strength").checkpoint()
            start = reached = _modularity(links, labels, total, nodes)
            turn = 0
            while True:
                half = _move(links, labels, total, turn, nodes).checkpoint()
                moved = _move(links, half, total, turn + 1, nodes).checkpoint()
                now = _modularity(links, moved, total, nodes)
                if now <= reached:
                    break
                gained, reached, labels, turn = now - reached, now, moved, turn + 2
                if gained < ROUND_GAIN:
                    break
            if reached - start < LEVEL_GAIN:
                break
            new = labels.select("node", "label")
            members = members.join(new, "node").select("gene", F.col("label").alias("node")).checkpoint()
            joined = _ends(links, new, nodes).groupBy(F.col("x").alias("a"), F.col("y").alias("b")).agg(F.sum("weight").alias("weight"))
            coarse = _kept(joined)
            if links is not first:
                links.unpersist()
            links, nodes = coarse, new.select("label").distinct().count()
        names = members.groupBy("node").agg(F.min("gene").alias("community"))
        found = members.join(names, "node").select(F.col("gene").alias("node"), F.col("community").alias("label")).checkpoint()
        share = F.sum(F.when(F.col("x") == F.col("y"), F.col("weight")).otherwise(0.0)) / F.sum("weight")
        return _ends(first, found, genes).groupBy(F.col("a").alias("gene"), F.col("x").alias("community")).agg(share.alias("inside")).checkpoint()
    finally:
        links.unpersist()
        first.unpersist()
