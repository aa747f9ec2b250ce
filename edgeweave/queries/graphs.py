"""Named queries over the combined network of all records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from edgeweave.operators import communities, evidence
from edgeweave.operators import graph as g
from edgeweave.queries.common import JUDGED_LINES_SQL, records_of
from edgeweave.sources.tables import read_catalog


def undirected_edges(spark: SparkSession, folder: str) -> DataFrame:
    return g.undirected_edges(records_of(spark, folder))


def combined_network(spark: SparkSession, folder: str) -> DataFrame:
    return g.combined_network(records_of(spark, folder))


def group_combined_network(spark: SparkSession, folder: str) -> DataFrame:
    return g.group_combined_network(records_of(spark, folder))


def degree_distribution(spark: SparkSession, folder: str) -> DataFrame:
    return g.degree_distribution(records_of(spark, folder))


def pair_support(spark: SparkSession, folder: str) -> DataFrame:
    return g.pair_support(records_of(spark, folder))


def network_overlap(spark: SparkSession, folder: str) -> DataFrame:
    return g.network_overlap(records_of(spark, folder))


def gene_degree(spark: SparkSession, folder: str) -> DataFrame:
    return g.gene_degree(records_of(spark, folder))


def top_hub_genes(spark: SparkSession, folder: str) -> DataFrame:
    return g.top_hub_genes(records_of(spark, folder))


def gene_group_edges(spark: SparkSession, folder: str) -> DataFrame:
    return g.gene_group_edges(records_of(spark, folder))


def connected_components(spark: SparkSession, folder: str) -> DataFrame:
    return g.connected_components(records_of(spark, folder))


def component_sizes(spark: SparkSession, folder: str) -> DataFrame:
    records = records_of(spark, folder)
    return g.component_sizes(records, g.connected_components(records))


def hop_distances(spark: SparkSession, folder: str) -> DataFrame:
    records = records_of(spark, folder)
    return g.hop_distances(records, g.busiest_first_endpoint(records))


def two_hop_neighbourhood(spark: SparkSession, folder: str) -> DataFrame:
    records = records_of(spark, folder)
    return g.two_hop_neighbourhood(records, g.busiest_first_endpoint(records))


def weighted_pagerank(spark: SparkSession, folder: str) -> DataFrame:
    return g.weighted_pagerank(records_of(spark, folder))


def triangles_per_gene(spark: SparkSession, folder: str) -> DataFrame:
    return g.triangles_per_gene(records_of(spark, folder))


def network_backbone(spark: SparkSession, folder: str) -> DataFrame:
    return evidence.network_backbone(records_of(spark, folder))


def evidence_weights(spark: SparkSession, folder: str) -> DataFrame:
    return evidence.evidence_weights(records_of(spark, folder), read_catalog(spark, folder))


def gene_communities(spark: SparkSession, folder: str) -> DataFrame:
    return communities.gene_communities(records_of(spark, folder))


_PAIRED = JUDGED_LINES_SQL + """, paired AS (
  SELECT *, least(gene_a, gene_b) AS lo, greatest(gene_a, gene_b) AS hi FROM records
)"""

UNDIRECTED_EDGES_SQL = _PAIRED + """
SELECT file_name, lo, hi, count(*) AS lines,
  min(weight) FILTER (WHERE NOT isnan(weight) AND NOT isinf(weight)) AS min_weight,
  max(weight) FILTER (WHERE NOT isnan(weight) AND NOT isinf(weight)) AS max_weight,
  lo <> hi AND bool_or(gene_a = lo) AND bool_or(gene_a <> lo) AS both_directions
FROM paired GROUP BY file_name, lo, hi"""

COMBINED_NETWORK_SQL = _PAIRED + """
SELECT lo, hi, count(DISTINCT file_name) AS networks, count(DISTINCT network_group_name) AS groups,
  count(*) AS edges, sum(weight) AS total_weight, max(weight) AS max_weight
FROM paired WHERE gene_a <> gene_b AND weight IS NOT NULL AND NOT isnan(weight) AND NOT isinf(weight)
GROUP BY lo, hi"""

NETWORK_BACKBONE_SQL = "WITH combined AS (" + COMBINED_NETWORK_SQL + """), pairs AS (SELECT * FROM combined WHERE total_weight > 0),
totals AS (
  SELECT gene, count(*) AS k, sum(total_weight) AS total
  FROM (SELECT lo AS gene, total_weight FROM pairs UNION ALL SELECT hi, total_weight FROM pairs) GROUP BY gene
), scored AS (
  SELECT p.lo, p.hi, p.total_weight, least(
    CASE WHEN a.k = 1 THEN 1.0 ELSE pow(1 - p.total_weight / a.total, a.k - 1) END,
    CASE WHEN b.k = 1 THEN 1.0 ELSE pow(1 - p.total_weight / b.total, b.k - 1) END) AS significance
  FROM pairs p JOIN totals a ON a.gene = p.lo JOIN totals b ON b.gene = p.hi
)
SELECT * FROM scored WHERE significance < 0.05"""

GROUP_COMBINED_NETWORK_SQL = _PAIRED + """
SELECT network_group_name, lo, hi, count(DISTINCT file_name) AS networks,
  count(*) AS edges, sum(weight) AS total_weight, max(weight) AS max_weight
FROM paired WHERE gene_a <> gene_b AND weight IS NOT NULL AND NOT isnan(weight) AND NOT isinf(weight)
GROUP BY network_group_name, lo, hi"""

PAIR_SUPPORT_SQL = _PAIRED + """
SELECT lo, hi, count(DISTINCT file_name) AS networks, count(DISTINCT network_group_name) AS groups,
  list_sort(list(DISTINCT file_name)) AS file_names
FROM paired WHERE gene_a <> gene_b GROUP BY lo, hi HAVING count(DISTINCT file_name) >= 3"""

NETWORK_OVERLAP_SQL = _PAIRED + """, sets AS (SELECT DISTINCT file_name, lo, hi FROM paired WHERE gene_a <> gene_b),
sizes AS (SELECT file_name, count(*) AS size FROM sets GROUP BY file_name)
SELECT a.file_name AS file_a, b.file_name AS file_b, count(*) AS shared, sa.size AS size_a, sb.size AS size_b,
  count(*) / (sa.size + sb.size - count(*)) AS jaccard
FROM sets a JOIN sets b ON a.lo = b.lo AND a.hi = b.hi AND a.file_name < b.file_name
JOIN sizes sa ON sa.file_name = a.file_name JOIN sizes sb ON sb.file_name = b.file_name
GROUP BY a.file_name, b.file_name, sa.size, sb.size"""

_ENDS = JUDGED_LINES_SQL + """, ends AS (
  SELECT gene_a AS gene, CASE WHEN gene_a <> gene_b THEN gene_b END AS partner, file_name, network_group_name, weight FROM records
  UNION ALL
  SELECT gene_b, gene_a, file_name, network_group_name, weight FROM records WHERE gene_a <> gene_b
)"""

GENE_DEGREE_SQL = _ENDS + """
SELECT gene, count(*) AS edges, count(DISTINCT partner) AS partners, count(DISTINCT file_name) AS networks,
  count(DISTINCT network_group_name) AS groups
FROM ends GROUP BY gene"""

TOP_HUB_GENES_SQL = _ENDS + """, scored AS (
  SELECT network_group_name, gene, count(DISTINCT partner) AS partners FROM ends GROUP BY network_group_name, gene
), ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY network_group_name ORDER BY partners DESC, gene) AS INT) AS rank FROM scored
)
SELECT network_group_name, rank, gene, partners FROM ranked WHERE rank <= 10"""

GENE_GROUP_EDGES_SQL = _ENDS + """
SELECT gene, network_group_name, count(*) AS edges,
  coalesce(sum(weight) FILTER (WHERE NOT isnan(weight) AND NOT isinf(weight)), 0.0) AS weight_sum
FROM ends GROUP BY gene, network_group_name"""

_SIMPLE = _PAIRED + """, simple AS (SELECT DISTINCT lo, hi FROM paired WHERE lo <> hi),
adj AS (SELECT lo AS u, hi AS v FROM simple UNION ALL SELECT hi, lo FROM simple)"""

DEGREE_DISTRIBUTION_SQL = _SIMPLE + """, genes AS (
  SELECT gene_a AS gene FROM records UNION SELECT gene_b FROM records
), degree AS (
  SELECT g.gene, count(adj.v) AS partners FROM genes g LEFT JOIN adj ON adj.u = g.gene GROUP BY g.gene
), counts AS (
  SELECT partners, count(*) AS genes FROM degree GROUP BY partners
)
SELECT partners, genes, genes / sum(genes) OVER () AS share,
  CAST(sum(genes) OVER (ORDER BY partners DESC) AS BIGINT) AS genes_at_least
FROM counts"""

TRIANGLES_PER_GENE_SQL = _SIMPLE + """, tri AS (
  SELECT a.lo AS x, a.hi AS y, b.hi AS z FROM simple a JOIN simple b ON a.lo = b.lo AND a.hi < b.hi
  JOIN simple c ON c.lo = a.hi AND c.hi = b.hi
), per_gene AS (
  SELECT gene, count(*) AS triangles FROM (SELECT x AS gene FROM tri UNION ALL SELECT y FROM tri UNION ALL SELECT z FROM tri) GROUP BY gene
)
SELECT p.gene, p.triangles, (SELECT count(*) FROM adj WHERE adj.u = p.gene) AS degree FROM per_gene p"""

TWO_HOP_NEIGHBOURHOOD_SQL = _SIMPLE + """, hub AS (
  SELECT gene_a AS g FROM records GROUP BY gene_a ORDER BY count(*) DESC, gene_a LIMIT 1
), first AS (
  SELECT CASE WHEN gene_a = (SELECT g FROM hub) THEN gene_b ELSE gene_a END AS gene, count(DISTINCT file_name) AS direct_networks
  FROM records WHERE gene_a <> gene_b AND (gene_a = (SELECT g FROM hub) OR gene_b = (SELECT g FROM hub)) GROUP BY 1
)
SELECT gene, 1 AS hops, direct_networks FROM first
UNION ALL
SELECT DISTINCT adj.v, 2, 0 FROM adj JOIN first ON adj.u = first.gene
WHERE adj.v <> (SELECT g FROM hub) AND adj.v NOT IN (SELECT gene FROM first)"""
