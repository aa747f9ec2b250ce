"""The combined network: all records read as one undirected gene graph.

Pairs are keyed by ``lo``/``hi``, the smaller and larger id in binary order.
Aggregations first reduce to (pair, network) rows, so repeated lines and a
network holding a large share of the edges are combined map-side before any
shuffle. Iterative algorithms (components, breadth-first search, PageRank)
checkpoint their state to the shared folder every round, so their lineage
stays short and a lost executor recomputes one round, not the whole history.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from edgeweave.functions import rules
from edgeweave.operators.triangles import triangle_counts
from edgeweave.session import bounded, fixed_layout, shared_dir

# Sub-groups a network group's genes are spread over before the final top-k,
# so a group holding most genes is ranked by many tasks.
TOP_K_SALT = 64


def with_pair(records: DataFrame) -> DataFrame:
    """Records with ``lo`` and ``hi`` added."""
    return records.withColumn("lo", rules.pair_low("gene_a", "gene_b")).withColumn(
        "hi", rules.pair_high("gene_a", "gene_b")
    )


def undirected_edges(records: DataFrame) -> DataFrame:
    """Per network and unordered pair: lines, finite weight range, and whether
    the network lists the pair in both directions."""
    finite = F.when(rules.is_finite("weight"), F.col("weight"))
    paired = with_pair(records)
    out = paired.groupBy("file_name", "lo", "hi").agg(
        F.count(F.lit(1)).alias("lines"),
        F.min(finite).alias("min_weight"),
        F.max(finite).alias("max_weight"),
        F.max((F.col("gene_a") == F.col("lo")).cast("int")).alias("_forward"),
        F.max((F.col("gene_a") != F.col("lo")).cast("int")).alias("_backward"),
    )
    both = (F.col("lo") != F.col("hi")) & (F.col("_forward") == 1) & (F.col("_backward") == 1)
    return out.select("file_name", "lo", "hi", "lines", "min_weight", "max_weight", both.alias("both_directions"))


def _dealt_pairs(records: DataFrame, finite_only: bool) -> DataFrame:
    """(lo, hi, file_name, network_group_name, weight) of records that join different genes.

    The records are dealt out by pair once. Whatever is grouped by pair and
    more after that stays where it is.
    """
    rows = records.where(F.col("gene_a") != F.col("gene_b"))
    if finite_only:
        rows = rows.where(rules.is_finite("weight"))
    paired = with_pair(rows).select("lo", "hi", "file_name", "network_group_name", "weight")
    # Never null, but said here: a later join on the pair would add it to its side alone,
    # and two sides that differ are each read and shuffled for themselves.
    return paired.where("lo is not null and hi is not null").repartition("lo", "hi")


def combined_network(records: DataFrame) -> DataFrame:
    """One row per unordered pair of different genes with finite weights: the
    networks and groups supporting it, its edges, total and largest weight."""
    return group_combined_network(records).groupBy("lo", "hi").agg(
        F.sum("networks").alias("networks"),
        F.count("network_group_name").alias("groups"),
        F.sum("edges").alias("edges"),
        F.sum("total_weight").alias("total_weight"),
        F.max("max_weight").alias("max_weight"),
    )


def group_combined_network(records: DataFrame) -> DataFrame:
    """combined_network kept apart per network group: one row per group and
    unordered pair of different genes with finite weights, so each kind of
    evidence can be weighed on its own before the groups are combined.

    Few records share a pair, so grouping them by hash would hold nearly all of
    a task's rows, once per step. They are sorted instead and counted in
    passing: the last record of each pair and group has the totals.
    """
    by_network = Window.partitionBy("lo", "hi", "network_group_name").orderBy("file_name")
    so_far = by_network.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    counted = _dealt_pairs(records, finite_only=True).select(
        "network_group_name",
        "lo",
        "hi",
        F.dense_rank().over(by_network).cast("bigint").alias("networks"),
        F.count(F.lit(1)).over(so_far).alias("edges"),
        F.sum("weight").over(so_far).alias("total_weight"),
        F.max("weight").over(so_far).alias("max_weight"),
        F.lead(F.lit(True)).over(by_network).alias("more"),
    )
    return counted.where("more is null").drop("more")


def pair_support(records: DataFrame, min_networks: int = 3) -> DataFrame:
    """Pairs found in at least ``min_networks`` distinct networks, any weight.

    Most pairs have fewer. They are dropped before names are gathered in lists.
    """
    per_net = _dealt_pairs(records, finite_only=False).select("lo", "hi", "file_name", "network_group_name").distinct()
    counted = per_net.withColumn("networks", F.count(F.lit(1)).over(Window.partitionBy("lo", "hi")))
    return counted.where(F.col("networks") >= min_networks).groupBy("lo", "hi").agg(
        F.first("networks").alias("networks"),
        F.countDistinct("network_group_name").alias("groups"),
        F.sort_array(F.collect_list("file_name")).alias("file_names"),
    )


def network_pair_sets(records: DataFrame) -> DataFrame:
    """Distinct (file_name, lo, hi) for pairs of different genes, all rows of a pair in one partition."""
    rows = records.where(F.col("gene_a") != F.col("gene_b")).select("file_name", "gene_a", "gene_b")
    return with_pair(rows).select("file_name", "lo", "hi").repartition("lo", "hi").distinct()


def network_overlap(records: DataFrame) -> DataFrame:
    """Per pair of networks sharing a gene pair: shared pairs, set sizes, Jaccard.

    Every network of a gene pair meets itself and those before it, at most as
    many as the catalog has. What a network shares with itself is its size, so
    one pass over the records counts everything; only the counts are kept.
    """
    up_to_this = Window.partitionBy("lo", "hi").orderBy("file_name").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    met = network_pair_sets(records).select(F.col("file_name").alias("file_b"), F.collect_list("file_name").over(up_to_this).alias("files"))
    counts = met.select(F.explode("files").alias("file_a"), "file_b").groupBy("file_a", "file_b").agg(F.count(F.lit(1)).alias("shared"))
    counts = counts.persist(StorageLevel.MEMORY_AND_DISK)
    small = bounded(counts.where("file_a = file_b").select("file_a", F.col("shared").alias("size")))
    out = counts.where("file_a < file_b").join(small.select("file_a", F.col("size").alias("size_a")), "file_a").join(
        small.select(F.col("file_a").alias("file_b"), F.col("size").alias("size_b")), "file_b"
    )
    jaccard = F.col("shared") / (F.col("size_a") + F.col("size_b") - F.col("shared"))
    return out.select("file_a", "file_b", "shared", "size_a", "size_b", jaccard.alias("jaccard"))


def endpoint_rows(records: DataFrame) -> DataFrame:
    """Each record once per distinct endpoint: (gene, partner, file_name,
    network_group_name, weight); a self-loop gives one row with null partner."""
    loop = F.col("gene_a") == F.col("gene_b")
    sides = F.when(
        loop, F.array(F.struct(F.col("gene_a").alias("gene"), F.lit(None).cast("string").alias("partner")))
    ).otherwise(
        F.array(
            F.struct(F.col("gene_a").alias("gene"), F.col("gene_b").alias("partner")),
            F.struct(F.col("gene_b").alias("gene"), F.col("gene_a").alias("partner")),
        )
    )
    return records.select(F.explode(sides).alias("s"), "file_name", "network_group_name", "weight").select(
        "s.gene", "s.partner", "file_name", "network_group_name", "weight"
    )


def gene_degree(records: DataFrame) -> DataFrame:
    """Per gene: edges touching it, distinct partners, networks and groups.

    One scan of the records. What a gene has is counted once repeats are
    combined: each pair for both its genes, and each gene with each of its
    networks and groups. So a hub gene's edges never meet in one task.
    """

    def fact(kind: str, a, b):
        return F.struct(F.lit(kind).alias("kind"), a.alias("a"), b.alias("b"))

    first, second = ([fact("network", F.col(gene), F.col("file_name")), fact("group", F.col(gene), F.col("network_group_name"))] for gene in ("gene_a", "gene_b"))
    pair = fact("pair", rules.pair_low("gene_a", "gene_b"), rules.pair_high("gene_a", "gene_b"))
    facts = F.when(F.col("gene_a") == F.col("gene_b"), F.array(*first)).otherwise(F.array(pair, *first, *second))
    distinct = records.select(F.explode(facts).alias("f")).groupBy("f.kind", "f.a", "f.b").agg(F.count(F.lit(1)).alias("n"))
    genes = F.when(F.col("kind") == "pair", F.array("a", "b")).otherwise(F.array("a"))

    def held(kind: str):
        return F.count(F.when(F.col("kind") == kind, F.col("b")))

    return distinct.select(F.explode(genes).alias("gene"), "kind", "b", "n").groupBy("gene").agg(
        F.sum(F.when(F.col("kind") == "network", F.col("n"))).alias("edges"),
        held("pair").alias("partners"),
        held("network").alias("networks"),
        held("group").alias("groups"),
    )


def top_hub_genes(records: DataFrame, top: int = 10) -> DataFrame:
    """Per network group, the ``top`` genes by distinct partners (ties by id).

    Each group's genes are first cut to a top-k within salted sub-groups, so
    the final per-group ranking sees at most ``top * TOP_K_SALT`` rows.
    """
    ends = endpoint_rows(records)
    genes = ends.select("network_group_name", "gene").distinct()
    partners = (
        ends.where(F.col("partner").isNotNull()).select("network_group_name", "gene", "partner").distinct()
        .groupBy("network_group_name", "gene").agg(F.count(F.lit(1)).alias("partners"))
    )
    scored = genes.join(partners, [genes["network_group_name"].eqNullSafe(partners["network_group_name"]), genes["gene"] == partners["gene"]], "left").select(
        genes["network_group_name"], genes["gene"], F.coalesce(partners["partners"], F.lit(0).cast("bigint")).alias("partners")
    )
    order = [F.col("partners").desc(), F.col("gene").asc()]
    salted = scored.withColumn("_salt", F.abs(F.xxhash64("gene")) % F.lit(TOP_K_SALT))
    local = salted.withColumn("_r", F.row_number().over(Window.partitionBy("network_group_name", "_salt").orderBy(*order)))
    candidates = local.where(F.col("_r") <= top)
    ranked = candidates.withColumn("rank", F.row_number().over(Window.partitionBy("network_group_name").orderBy(*order)))
    return ranked.where(F.col("rank") <= top).select(
        "network_group_name", F.col("rank").cast("int").alias("rank"), "gene", "partners"
    )


def gene_group_edges(records: DataFrame) -> DataFrame:
    """Per (gene, network group): edges touching the gene and their finite weight sum."""
    ends = endpoint_rows(records)
    finite = F.when(rules.is_finite("weight"), F.col("weight"))
    return ends.groupBy("gene", "network_group_name").agg(
        F.count(F.lit(1)).alias("edges"), F.coalesce(F.sum(finite), F.lit(0.0)).alias("weight_sum")
    )


def simple_edges(records: DataFrame) -> DataFrame:
    """Distinct unordered pairs (lo, hi) of different genes, any weight."""
    rows = records.where(F.col("gene_a") != F.col("gene_b")).select("gene_a", "gene_b")
    return with_pair(rows).select("lo", "hi").distinct()


def gene_ids(records: DataFrame) -> DataFrame:
    """Every id appearing as gene_a or gene_b."""
    return records.select(F.explode(F.array("gene_a", "gene_b")).alias("gene")).distinct()


def degree_distribution(records: DataFrame) -> DataFrame:
    """Per number of distinct partners: how many genes have it, their share of
    all genes and how many genes have at least that many partners.

    Genes that only appear in self-loops count with 0 partners. The degree
    table is reduced to one row per distinct degree before the cumulative
    window; a graph with m pairs has fewer than sqrt(2m) + 1 distinct degrees,
    so the window's single partition stays small however large the graph.
    """
    per_gene = _neighbours(simple_edges(records)).groupBy("u").agg(F.count(F.lit(1)).alias("partners"))
    lonely = gene_ids(records).join(per_gene.select(F.col("u").alias("gene")), "gene", "left_anti")
    degrees = per_gene.select("partners").unionByName(lonely.select(F.lit(0).cast("bigint").alias("partners")))
    counts = degrees.groupBy("partners").agg(F.count(F.lit(1)).alias("genes"))
    everyone = Window.partitionBy()
    at_least = Window.orderBy(F.col("partners").desc()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return counts.select(
        "partners",
        "genes",
        (F.col("genes") / F.sum("genes").over(everyone)).alias("share"),
        F.sum("genes").over(at_least).alias("genes_at_least"),
    )


def _neighbours(edges: DataFrame) -> DataFrame:
    return edges.select(F.col("lo").alias("u"), F.col("hi").alias("v")).unionByName(
        edges.select(F.col("hi").alias("u"), F.col("lo").alias("v"))
    )


def _normal(df: DataFrame, a: str, b: str) -> DataFrame:
    return df.select(F.least(a, b).alias("lo"), F.greatest(a, b).alias("hi")).where(F.col("lo") != F.col("hi")).distinct()


def _large_star(edges: DataFrame) -> DataFrame:
    n = _neighbours(edges)
    m = n.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    return _normal(n.where(F.col("v") > F.col("u")).join(m, "u"), "v", "m")


def _small_star(edges: DataFrame) -> DataFrame:
    n = _neighbours(edges).where(F.col("v") < F.col("u"))
    m = n.groupBy("u").agg(F.min("v").alias("m"))
    emitted = n.join(m, "u").select("v", "m").unionByName(m.select(F.col("u").alias("v"), "m"))
    return _normal(emitted, "v", "m")


def connected_components(records: DataFrame) -> DataFrame:
    """Label every gene with the smallest id of its connected component.

    Alternates the large-star and small-star operations of Kiveris et al.,
    "Connected Components in MapReduce and Beyond" (SoCC 2014), until a round
    changes no edge; then every component is a star around its smallest id.
    Only min-aggregations and equi-joins are used, and each round's edges are
    checkpointed.
    """
    shared_dir(records.sparkSession)
    edges = simple_edges(records).checkpoint(eager=True)
    while True:
        nxt = _small_star(_large_star(edges)).checkpoint(eager=True)
        gained = nxt.join(edges, ["lo", "hi"], "left_anti").limit(1).count()
        lost = edges.join(nxt, ["lo", "hi"], "left_anti").limit(1).count()
        edges = nxt
        if gained == 0 and lost == 0:
            break
    labels = _neighbours(edges).groupBy("u").agg(F.min("v").alias("_m"))
    labels = labels.select(F.col("u").alias("gene"), F.least("u", "_m").alias("component"))
    everyone = gene_ids(records)
    return everyone.join(labels, "gene", "left").select("gene", F.coalesce("component", "gene").alias("component"))


def component_sizes(records: DataFrame, labels: DataFrame) -> DataFrame:
    """Per component: distinct genes, records inside it and distinct networks."""
    genes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("genes"))
    lab = labels.select(F.col("gene").alias("gene_a"), "component")
    rows = records.select("gene_a", "file_name").join(lab, "gene_a")
    per_net = rows.groupBy("component", "file_name").agg(F.count(F.lit(1)).alias("_n"))
    stats = per_net.groupBy("component").agg(F.sum("_n").alias("edges"), F.count(F.lit(1)).alias("networks"))
    out = genes.join(stats, "component", "left")
    zero = F.lit(0).cast("bigint")
    return out.select("component", "genes", F.coalesce("edges", zero).alias("edges"), F.coalesce("networks", zero).alias("networks"))


def busiest_first_endpoint(records: DataFrame) -> str | None:
    """The gene_a with the most records, ties to the smallest id."""
    top = (
        records.groupBy("gene_a").agg(F.count(F.lit(1)).alias("n"))
        .orderBy(F.col("n").desc(), F.col("gene_a").asc()).limit(1).collect()
    )
    return top[0].gene_a if top else None


def hop_distances(records: DataFrame, source: str | None, max_hops: int | None = None) -> DataFrame:
    """Breadth-first distances from ``source`` over the undirected simple graph; none without a source.

    Each round expands the frontier by one join against the adjacency and an
    anti-join against the genes already reached; both are checkpointed.
    """
    spark = records.sparkSession
    if source is None:
        return spark.createDataFrame([], "gene string, hops int")
    shared_dir(spark)
    adjacency = _neighbours(simple_edges(records)).checkpoint(eager=True)
    reached = spark.createDataFrame([(source, 0)], "gene string, hops int").checkpoint(eager=True)
    frontier = reached.select("gene")
    hops = 0
    while max_hops is None or hops < max_hops:
        hops += 1
        step = bounded(frontier).join(adjacency, frontier["gene"] == adjacency["u"]).select(F.col("v").alias("gene")).distinct()
        new = step.join(reached, "gene", "left_anti").checkpoint(eager=True)
        if new.limit(1).count() == 0:
            break
        reached = reached.unionByName(new.select("gene", F.lit(hops).alias("hops"))).checkpoint(eager=True)
        frontier = new
    return reached


def two_hop_neighbourhood(records: DataFrame, source: str) -> DataFrame:
    """Genes one or two steps from ``source``, with networks linking them directly."""
    rows = records.where(F.col("gene_a") != F.col("gene_b"))
    touching = rows.where((F.col("gene_a") == F.lit(source)) | (F.col("gene_b") == F.lit(source)))
    first = touching.select(
        F.when(F.col("gene_a") == F.lit(source), F.col("gene_b")).otherwise(F.col("gene_a")).alias("gene"), "file_name"
    ).groupBy("gene").agg(F.countDistinct("file_name").alias("direct_networks"))
    adjacency = _neighbours(simple_edges(records))
    near = bounded(first.select(F.col("gene").alias("u")))
    second = adjacency.join(near, "u").select(F.col("v").alias("gene")).distinct()
    second = second.where(F.col("gene") != F.lit(source)).join(first.select("gene"), "gene", "left_anti")
    return first.select("gene", F.lit(1).alias("hops"), "direct_networks").unionByName(
        second.select("gene", F.lit(2).alias("hops"), F.lit(0).cast("bigint").alias("direct_networks"))
    )


def weighted_pagerank(
    records: DataFrame, damping: float = 0.85, tolerance: float = 1e-7, rounds_per_check: int = 10
) -> DataFrame:
    """Weighted PageRank on the combined network (pair weight = total weight).

    Power iteration from the uniform vector; every ``rounds_per_check`` rounds
    the ranks are checkpointed and iteration stops once no score moves by more
    than ``tolerance`` relative to itself. A gene whose pairs all weigh 0 passes
    its score on in equal parts.

    The links are hash-partitioned by source once and checkpointed with that
    partitioning. Each round's aggregate by destination leaves the ranks
    partitioned the same way, so the next round's join needs no exchange on
    either side and the links never move: one round is one shuffle of
    map-side combined contributions. The join builds its hash table on the
    ranks, so the links are streamed, not sorted, every round.
    """
    spark = records.sparkSession
    shared_dir(spark)
    pairs = combined_network(records).select("lo", "hi", F.col("total_weight").alias("w"))
    directed = pairs.select(F.col("lo").alias("src"), F.col("hi").alias("dst"), "w").unionByName(
        pairs.select(F.col("hi").alias("src"), F.col("lo").alias("dst"), "w")
    )
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    by_src = Window.partitionBy("src")
    total = F.sum("w").over(by_src)
    share = F.when(total == 0, 1 / F.count(F.lit(1)).over(by_src)).otherwise(F.try_divide("w", total))
    with fixed_layout(spark):
        links = (
            directed.repartition(parts, "src")
            .select("src", "dst", share.alias("p"))
            .checkpoint(eager=True)
        )
    # Grouping the checkpoint by its own partitioning key needs no shuffle.
    nodes = links.groupBy("src").agg(F.count(F.lit(1)).alias("_links")).select(F.col("src").alias("gene"))
    nodes = nodes.checkpoint(eager=True)
    n = nodes.count()
    if n == 0:
        return spark.createDataFrame([], "gene string, rank_score double")
    base = (1.0 - damping) / n
    ranks = nodes.select("gene", F.lit(1.0 / n).alias("r"))
    while True:
        previous = ranks
        for _ in range(rounds_per_check):
            # Every pair is linked in both directions, so each node is the
            # destination of at least one link: the aggregate alone yields
            # every node's new score, with no join back to the node list.
            sources = ranks.select(F.col("gene").alias("src"), "r").hint("shuffle_hash")
            contrib = links.join(sources, "src").groupBy("dst").agg(F.sum(F.col("r") * F.col("p")).alias("c"))
            ranks = contrib.select(F.col("dst").alias("gene"), (F.lit(base) + F.lit(damping) * F.col("c")).alias("r"))
        ranks = ranks.checkpoint(eager=True)
        moved = ranks.join(previous.withColumnRenamed("r", "r0"), "gene").agg(
            F.max(F.abs(F.col("r") - F.col("r0")) / F.col("r")).alias("d")
        ).collect()[0].d
        if moved is not None and moved < tolerance:
            break
    return ranks.select("gene", F.col("r").alias("rank_score"))


def triangles_per_gene(records: DataFrame) -> DataFrame:
    """Triangles through each gene of the simple graph, with its degree (see :mod:`edgeweave.operators.triangles`)."""
    edges = simple_edges(records).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return triangle_counts(edges, _neighbours(edges).groupBy("u").agg(F.count(F.lit(1)).alias("d")))
    finally:
        edges.unpersist()
