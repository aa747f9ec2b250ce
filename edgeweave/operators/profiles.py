"""Per-network, per-group and per-source profiles of the job's records.

All counts are partial (map-side combined) aggregations, so a network holding
a large share of the edges is summed by every task that holds its rows.
Distinct gene counts first de-duplicate (key, gene) pairs, a shuffle keyed by
the pair rather than by the hot network alone. Results are joined to the
catalog, a table of one row per network.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from edgeweave.functions import rules


def endpoints(records: DataFrame, *keys: str) -> DataFrame:
    """Each record's two endpoint ids as rows ``(*keys, gene)``."""
    return records.select(*keys, F.explode(F.array("gene_a", "gene_b")).alias("gene"))


def distinct_genes(records: DataFrame, key: str, name: str = "genes") -> DataFrame:
    """Number of distinct endpoint ids per ``key`` (null keys kept)."""
    pairs = endpoints(records, key).distinct()
    return pairs.groupBy(key).agg(F.count(F.lit(1)).alias(name))


def self_loops(records: DataFrame) -> DataFrame:
    """Networks with self-loops: their count and the network's edge count."""
    per_file = records.groupBy("file_name").agg(
        F.count(F.when(F.col("gene_a") == F.col("gene_b"), 1)).alias("self_loops"),
        F.count(F.lit(1)).alias("edges"),
    )
    return per_file.where(F.col("self_loops") > 0)


def reversed_pairs(records: DataFrame) -> DataFrame:
    """Per network, unordered pairs it lists in both directions."""
    ordered = records.where(F.col("gene_a") != F.col("gene_b")).select("file_name", "gene_a", "gene_b").distinct()
    keyed = ordered.select(
        "file_name",
        rules.pair_low("gene_a", "gene_b").alias("lo"),
        rules.pair_high("gene_a", "gene_b").alias("hi"),
    )
    both = keyed.groupBy("file_name", "lo", "hi").agg(F.count(F.lit(1)).alias("_directions"))
    return both.where(F.col("_directions") == 2).groupBy("file_name").agg(F.count(F.lit(1)).alias("pairs"))


def network_profile(records: DataFrame, catalog: DataFrame) -> DataFrame:
    """Per catalog network: edges, genes, self-loops and weight statistics."""
    finite = rules.is_finite("weight")
    stats = records.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("edges"),
        F.count(F.when(F.col("gene_a") == F.col("gene_b"), 1)).alias("self_loops"),
        F.count(F.when(F.col("weight").isNull(), 1)).alias("null_weights"),
        F.count(F.when(F.isnan("weight"), 1)).alias("nan_weights"),
        F.min(F.when(finite, F.col("weight"))).alias("min_weight"),
        F.max(F.when(finite, F.col("weight"))).alias("max_weight"),
        F.avg(F.when(finite, F.col("weight"))).alias("mean_weight"),
    )
    genes = distinct_genes(records, "file_name")
    base = catalog.select("file_name")
    joined = base.join(stats, "file_name", "left").join(genes, "file_name", "left")
    zero = F.lit(0).cast("bigint")
    return joined.select(
        "file_name",
        F.coalesce("edges", zero).alias("edges"),
        F.coalesce("genes", zero).alias("genes"),
        F.coalesce("self_loops", zero).alias("self_loops"),
        F.coalesce("null_weights", zero).alias("null_weights"),
        F.coalesce("nan_weights", zero).alias("nan_weights"),
        "min_weight",
        "max_weight",
        "mean_weight",
    )


def _edges_per_file(records: DataFrame) -> DataFrame:
    return records.groupBy("file_name").agg(F.count(F.lit(1)).alias("edges"))


def group_summary(records: DataFrame, catalog: DataFrame) -> DataFrame:
    """Per catalog network group: networks, networks with edges, edges, genes."""
    per_file = catalog.select("file_name", "network_group_name").join(_edges_per_file(records), "file_name", "left")
    groups = per_file.groupBy("network_group_name").agg(
        F.count(F.lit(1)).alias("networks"),
        F.count(F.when(F.col("edges") > 0, 1)).alias("networks_with_edges"),
        F.coalesce(F.sum("edges"), F.lit(0)).cast("bigint").alias("edges"),
    )
    genes = distinct_genes(records, "network_group_name")
    joined = groups.join(genes, groups["network_group_name"].eqNullSafe(genes["network_group_name"]), "left")
    return joined.select(
        groups["network_group_name"],
        "networks",
        "networks_with_edges",
        "edges",
        F.coalesce(genes["genes"], F.lit(0).cast("bigint")).alias("genes"),
    )


def source_summary(records: DataFrame, catalog: DataFrame) -> DataFrame:
    """Per catalog source: networks, edges and the sorted groups it feeds."""
    per_file = catalog.select("file_name", "source", "network_group_name").join(
        _edges_per_file(records), "file_name", "left"
    )
    return per_file.groupBy("source").agg(
        F.count(F.lit(1)).alias("networks"),
        F.coalesce(F.sum("edges"), F.lit(0)).cast("bigint").alias("edges"),
        F.sort_array(F.collect_set("network_group_name")).alias("groups"),
    )


def publication_index(records: DataFrame, catalog: DataFrame) -> DataFrame:
    """Per publication id: the network files it backs and their edges."""
    per_file = (
        catalog.where(F.col("pubmed_id").isNotNull())
        .select("file_name", "pubmed_id")
        .join(_edges_per_file(records), "file_name", "left")
    )
    return per_file.groupBy("pubmed_id").agg(
        F.sort_array(F.collect_list("file_name")).alias("file_names"),
        F.count(F.lit(1)).alias("networks"),
        F.coalesce(F.sum("edges"), F.lit(0)).cast("bigint").alias("edges"),
    )


def network_size_ranking(records: DataFrame, catalog: DataFrame) -> DataFrame:
    """Per catalog network: edges, rank by edges within its group, share of all."""
    total = records.count()
    per_file = catalog.select("file_name", "network_group_name").join(_edges_per_file(records), "file_name", "left")
    per_file = per_file.withColumn("edges", F.coalesce("edges", F.lit(0).cast("bigint")))
    within = Window.partitionBy("network_group_name").orderBy(F.col("edges").desc())
    share = (F.col("edges") / F.lit(total)) if total else F.lit(None).cast("double")
    return per_file.select(
        "file_name",
        "network_group_name",
        "edges",
        F.rank().over(within).cast("int").alias("rank"),
        share.alias("share_of_all"),
    )


def weight_histogram(records: DataFrame, bins: int = 10) -> DataFrame:
    """Per network, counts of weights in ``bins`` equal bins over [0, 1]."""
    w = F.col("weight")
    inside = records.where(w.isNotNull() & ~F.isnan(w) & (w >= 0) & (w <= 1))
    b = F.least(F.floor(w * F.lit(bins)), F.lit(bins - 1)).cast("int")
    counted = inside.groupBy("file_name", b.alias("bin")).agg(F.count(F.lit(1)).alias("lines"))
    return counted.select(
        "file_name",
        "bin",
        (F.col("bin") / F.lit(float(bins))).alias("low"),
        ((F.col("bin") + 1) / F.lit(float(bins))).alias("high"),
        "lines",
    )
