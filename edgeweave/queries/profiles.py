"""Named queries profiling the job's records per network, group and source."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from edgeweave.operators import profiles as prof
from edgeweave.operators.lines import enriched_edges
from edgeweave.queries.common import JUDGED_LINES_SQL, SUFFIX, inputs_of, records_of


def _records_and_catalog(spark: SparkSession, folder: str):
    inputs = inputs_of(spark, folder)
    return enriched_edges(inputs, SUFFIX), inputs.catalog


def self_loops(spark: SparkSession, folder: str) -> DataFrame:
    return prof.self_loops(records_of(spark, folder))


def reversed_pairs(spark: SparkSession, folder: str) -> DataFrame:
    return prof.reversed_pairs(records_of(spark, folder))


def network_profile(spark: SparkSession, folder: str) -> DataFrame:
    return prof.network_profile(*_records_and_catalog(spark, folder))


def group_summary(spark: SparkSession, folder: str) -> DataFrame:
    return prof.group_summary(*_records_and_catalog(spark, folder))


def source_summary(spark: SparkSession, folder: str) -> DataFrame:
    return prof.source_summary(*_records_and_catalog(spark, folder))


def publication_index(spark: SparkSession, folder: str) -> DataFrame:
    return prof.publication_index(*_records_and_catalog(spark, folder))


def network_size_ranking(spark: SparkSession, folder: str) -> DataFrame:
    return prof.network_size_ranking(*_records_and_catalog(spark, folder))


def network_weight_histogram(spark: SparkSession, folder: str) -> DataFrame:
    return prof.weight_histogram(records_of(spark, folder))


SELF_LOOPS_SQL = JUDGED_LINES_SQL + """SELECT file_name, count(*) FILTER (WHERE gene_a = gene_b) AS self_loops, count(*) AS edges
FROM records GROUP BY file_name HAVING count(*) FILTER (WHERE gene_a = gene_b) > 0"""

REVERSED_PAIRS_SQL = JUDGED_LINES_SQL + """, d AS (SELECT DISTINCT file_name, gene_a, gene_b FROM records WHERE gene_a <> gene_b)
SELECT x.file_name, count(*) AS pairs FROM d x JOIN d y
  ON x.file_name = y.file_name AND x.gene_a = y.gene_b AND x.gene_b = y.gene_a AND x.gene_a < x.gene_b
GROUP BY x.file_name"""

NETWORK_PROFILE_SQL = JUDGED_LINES_SQL + """, fin AS (
  SELECT *, CASE WHEN weight IS NOT NULL AND NOT isnan(weight) AND NOT isinf(weight) THEN weight END AS fw FROM records
), stats AS (
  SELECT file_name, count(*) AS edges, count(*) FILTER (WHERE gene_a = gene_b) AS self_loops,
         count(*) FILTER (WHERE weight IS NULL) AS null_weights, count(*) FILTER (WHERE isnan(weight)) AS nan_weights,
         min(fw) AS min_weight, max(fw) AS max_weight, avg(fw) AS mean_weight
  FROM fin GROUP BY file_name
), genes AS (
  SELECT file_name, count(DISTINCT g) AS genes FROM (SELECT file_name, gene_a AS g FROM records UNION ALL SELECT file_name, gene_b FROM records) GROUP BY file_name
)
SELECT n.file_name, coalesce(edges, 0) AS edges, coalesce(genes, 0) AS genes, coalesce(self_loops, 0) AS self_loops,
       coalesce(null_weights, 0) AS null_weights, coalesce(nan_weights, 0) AS nan_weights, min_weight, max_weight, mean_weight
FROM networks n LEFT JOIN stats USING (file_name) LEFT JOIN genes USING (file_name)"""

GROUP_SUMMARY_SQL = JUDGED_LINES_SQL + """, per_file AS (
  SELECT n.file_name, n.network_group_name, count(r.file_name) AS edges FROM networks n LEFT JOIN records r USING (file_name)
  GROUP BY n.file_name, n.network_group_name
), genes AS (
  SELECT network_group_name, count(DISTINCT g) AS genes FROM (
    SELECT network_group_name, gene_a AS g FROM records UNION ALL SELECT network_group_name, gene_b FROM records)
  GROUP BY network_group_name
)
SELECT p.network_group_name, count(*) AS networks, count(*) FILTER (WHERE edges > 0) AS networks_with_edges,
       sum(edges) AS edges, coalesce(any_value(g.genes), 0) AS genes
FROM per_file p LEFT JOIN genes g ON p.network_group_name IS NOT DISTINCT FROM g.network_group_name
GROUP BY p.network_group_name"""

SOURCE_SUMMARY_SQL = JUDGED_LINES_SQL + """, per_file AS (
  SELECT n.file_name, n.source, n.network_group_name, count(r.file_name) AS edges FROM networks n LEFT JOIN records r USING (file_name)
  GROUP BY ALL
)
SELECT source, count(*) AS networks, sum(edges) AS edges,
       coalesce(list_sort(list(DISTINCT network_group_name) FILTER (WHERE network_group_name IS NOT NULL)), []) AS groups
FROM per_file GROUP BY source"""

PUBLICATION_INDEX_SQL = JUDGED_LINES_SQL + """, per_file AS (
  SELECT n.file_name, n.pubmed_id, count(r.file_name) AS edges FROM networks n LEFT JOIN records r USING (file_name)
  WHERE n.pubmed_id IS NOT NULL GROUP BY ALL
)
SELECT pubmed_id, list_sort(list(file_name)) AS file_names, count(*) AS networks, sum(edges) AS edges
FROM per_file GROUP BY pubmed_id"""

NETWORK_SIZE_RANKING_SQL = JUDGED_LINES_SQL + """, per_file AS (
  SELECT n.file_name, n.network_group_name, count(r.file_name) AS edges FROM networks n LEFT JOIN records r USING (file_name)
  GROUP BY ALL
)
SELECT file_name, network_group_name, edges,
       CAST(rank() OVER (PARTITION BY network_group_name ORDER BY edges DESC) AS INT) AS rank,
       edges / (SELECT count(*) FROM records) AS share_of_all
FROM per_file"""

NETWORK_WEIGHT_HISTOGRAM_SQL = JUDGED_LINES_SQL + """, b AS (
  SELECT file_name, CAST(least(floor(weight * 10), 9) AS INT) AS bin FROM records
  WHERE weight IS NOT NULL AND NOT isnan(weight) AND weight >= 0 AND weight <= 1
)
SELECT file_name, bin, bin / 10.0 AS low, (bin + 1) / 10.0 AS high, count(*) AS lines FROM b GROUP BY file_name, bin"""
