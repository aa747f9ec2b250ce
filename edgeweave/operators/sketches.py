"""Approximate summaries and samples of the job's records.

All of them are single-pass partial aggregations: HyperLogLog++ sketches
(``approx_count_distinct``) and Greenwald-Khanna summaries
(``percentile_approx``) are built per task and merged, so their memory is
fixed per group however many rows or hot keys a network holds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edgeweave.functions import rules

# Relative standard deviation of the distinct-count sketches. 0.005 keeps a
# 2% error bound at four standard deviations.
DISTINCT_RSD = 0.005

# Rank accuracy of the quantile summaries: the rank error is at most n / accuracy.
QUANTILE_ACCURACY = 10_000


def approx_distinct_genes(records: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Per network: exact edge count and an estimate of its distinct gene ids."""
    ends = records.select("file_name", F.explode(F.array("gene_a", "gene_b")).alias("gene"))
    per_file = ends.groupBy("file_name").agg(
        (F.count(F.lit(1)) / F.lit(2)).cast("bigint").alias("edges"),
        F.approx_count_distinct("gene", rsd).cast("double").alias("genes_estimate"),
    )
    return per_file


def approx_weight_quantiles(records: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per network with finite weights: their count, approximate median and 90th percentile."""
    finite = records.where(rules.is_finite("weight"))
    q = F.percentile_approx("weight", [0.5, 0.9], accuracy)
    agg = finite.groupBy("file_name").agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
    return agg.select("file_name", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"))


def _pair_key(records: DataFrame) -> DataFrame:
    rows = records.where(F.col("gene_a") != F.col("gene_b"))
    lo = rules.pair_low("gene_a", "gene_b")
    hi = rules.pair_high("gene_a", "gene_b")
    # A tab never occurs inside a cell of a tab-separated line, so it separates the ids unambiguously.
    return rows.select("network_group_name", F.concat_ws("\t", lo, hi).alias("_pair"))


def approx_pair_count(records: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct unordered gene pairs per network group and overall."""
    keyed = _pair_key(records)
    per_group = keyed.groupBy("network_group_name").agg(
        F.approx_count_distinct("_pair", rsd).cast("double").alias("pairs_estimate")
    )
    overall = keyed.agg(F.approx_count_distinct("_pair", rsd).cast("double").alias("pairs_estimate"))
    return per_group.select(F.lit("group").alias("scope"), "network_group_name", "pairs_estimate").unionByName(
        overall.select(F.lit("all").alias("scope"), F.lit(None).cast("string").alias("network_group_name"), "pairs_estimate")
    )


def sample_lines(lines: DataFrame, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """A random sample of stored lines: each is kept with probability ``fraction``, equal ones independently.

    A hash of the seed and the line's place (file and row) decides while the Parquet
    files are scanned, so the same lines are drawn however the scan is split into tasks.
    """
    draw = F.pmod(F.xxhash64("_metadata.file_name", "_metadata.row_index", F.lit(seed)), F.lit(1 << 40))
    return lines.where(draw < F.lit(int(fraction * (1 << 40))))
