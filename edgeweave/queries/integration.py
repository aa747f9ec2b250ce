"""Named queries around the whole job: runs, writes, read-backs and audits."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edgeweave import schemas
from edgeweave.operators import documents as docs
from edgeweave.operators.lines import enrich, good_edges, judged_lines, selected_files, tag_source
from edgeweave.plans.job import integrate as run_job
from edgeweave.plans.job import read_output
from edgeweave.queries.common import JUDGED_LINES_SQL, SUFFIX, inputs_of, records_of
from edgeweave.session import new_run_dir
from edgeweave.sinks.jsonl import read_jsonl, read_stage, write_jsonl, write_stage


def keep_heavy_weights(records: DataFrame) -> DataFrame:
    """Example caller stage: keep records whose weight is at least 0.5.

    Spark orders NaN above every number, so NaN weights are kept; nulls are
    dropped.
    """
    return records.where(F.col("weight") >= F.lit(0.5))


def integrate(spark: SparkSession, folder: str) -> DataFrame:
    """The whole job over all catalog files; returns the output read back."""
    result = run_job(spark, inputs_of(spark, folder), new_run_dir(spark, "integrate"))
    return read_output(spark, result.output)


def integrate_first_n(spark: SparkSession, folder: str) -> DataFrame:
    """The default trial run: the first 10 catalog files only."""
    result = run_job(spark, inputs_of(spark, folder), new_run_dir(spark, "first-n"), max_files=10)
    return read_output(spark, result.output)


def integrate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The job writing one nested document per first endpoint; read back nested."""
    result = run_job(spark, inputs_of(spark, folder), new_run_dir(spark, "documents"), shape="documents")
    return read_jsonl(spark, result.output, schemas.DOCUMENT_RECORD)


def integrate_with_audit(spark: SparkSession, folder: str) -> DataFrame:
    """The job followed by its audit table, read back from next to the output."""
    result = run_job(spark, inputs_of(spark, folder), new_run_dir(spark, "audited"), audit=True)
    return spark.read.parquet(result.audit)


def integrate_user_stage(spark: SparkSession, folder: str) -> DataFrame:
    """The job with a caller's stage (weights of at least 0.5) before the write."""
    result = run_job(spark, inputs_of(spark, folder), new_run_dir(spark, "staged"), transform=keep_heavy_weights)
    return read_output(spark, result.output)


def user_stage(spark: SparkSession, folder: str) -> DataFrame:
    """A caller's table-to-table function applied to the enriched records."""
    return records_of(spark, folder).transform(keep_heavy_weights)


def enrich_edges(spark: SparkSession, folder: str) -> DataFrame:
    """Good lines tagged with their file name, joined to the catalog."""
    inputs = inputs_of(spark, folder)
    files = selected_files(inputs, SUFFIX)
    good = good_edges(judged_lines(inputs, files)).select("file_name", "gene_a", "gene_b", "weight")
    return enrich(good, inputs.catalog)


def jsonl_sink(spark: SparkSession, folder: str) -> DataFrame:
    """Records written as gzipped JSON Lines and read back."""
    out = new_run_dir(spark, "jsonl")
    write_jsonl(records_of(spark, folder), out)
    return read_jsonl(spark, out)


def cap_output_files(spark: SparkSession, folder: str) -> DataFrame:
    """The job's output written into at most two part files and read back."""
    result = run_job(spark, inputs_of(spark, folder), new_run_dir(spark, "capped"), max_output_files=2)
    return read_output(spark, result.output)


def stage_inputs(spark: SparkSession, folder: str) -> DataFrame:
    """Records staged as Parquet by network group; one group read back."""
    out = new_run_dir(spark, "stage")
    write_stage(records_of(spark, folder), out)
    return read_stage(spark, out, group="Coexpression")


def stage_then_integrate(spark: SparkSession, folder: str) -> DataFrame:
    """Stage once, then write the job's output from the stage alone."""
    stage = new_run_dir(spark, "stage")
    write_stage(records_of(spark, folder), stage)
    out = new_run_dir(spark, "from-stage")
    write_jsonl(read_stage(spark, stage), out)
    return read_jsonl(spark, out)


def output_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Per catalog row, good lines in and records in the written output."""
    result = run_job(spark, inputs_of(spark, folder), new_run_dir(spark, "audit"), audit=True)
    table = spark.read.parquet(result.audit)
    return table.select("file_name", "rows_in", "rows_out", (F.col("rows_in") == F.col("rows_out")).alias("ok"))


def cache_reuse(spark: SparkSession, folder: str) -> DataFrame:
    """Records kept once, then counted per network group and per source.

    Both counts are written together, as one union, from the persisted
    records, so the lines are scanned once. The small result goes to a new
    run folder before the records are released, and is read back from there.
    """
    records = records_of(spark, folder).select("network_group_name", "source").persist(StorageLevel.MEMORY_AND_DISK)
    out = new_run_dir(spark, "cache-reuse")
    try:
        groups = records.groupBy(F.col("network_group_name").alias("name")).agg(F.count(F.lit(1)).alias("n"))
        sources = records.groupBy(F.col("source").alias("name")).agg(F.count(F.lit(1)).alias("n"))
        counts = groups.select(F.lit("group").alias("kind"), "name", "n").unionByName(
            sources.select(F.lit("source").alias("kind"), "name", "n")
        )
        counts.coalesce(1).write.parquet(out)
    finally:
        records.unpersist()
    return spark.read.schema("kind string, name string, n bigint").parquet(out)


def cast_double(spark: SparkSession, folder: str) -> DataFrame:
    """Weights typed as doubles and totalled per first endpoint."""
    records = records_of(spark, folder)
    return records.groupBy("gene_a").agg(
        F.sum("weight").alias("total_weight"), F.count("weight").alias("n_weights")
    )


def gene_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Per-gene documents returned flat, with each edge's position."""
    return docs.gene_documents_flat(records_of(spark, folder))


def chunked_gene_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Per-gene documents cut into chunks of at most 1000 edges, written as
    gzipped JSON Lines and read back."""
    out = new_run_dir(spark, "chunks")
    write_jsonl(docs.chunked_documents(records_of(spark, folder), catalog=inputs_of(spark, folder).catalog), out)
    schema = "gene_a string, chunk int, n_chunks int, edges array<struct<gene_b:string,file_name:string,weight:double,network_group_name:string,network_name:string,source:string,pubmed_id:string>>"
    return spark.read.schema(schema).json(out)


def largest_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 first endpoints with the most records."""
    return docs.largest_documents(records_of(spark, folder))


def gene_partner_lists(spark: SparkSession, folder: str) -> DataFrame:
    """Directed adjacency lists per first endpoint."""
    return docs.partner_lists(records_of(spark, folder))


def tag_source_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every stored '.gz' line labelled with its file name."""
    return tag_source(inputs_of(spark, folder).lines, SUFFIX)


INTEGRATE_SQL = JUDGED_LINES_SQL + "SELECT * FROM records"

INTEGRATE_FIRST_N_SQL = JUDGED_LINES_SQL + """SELECT * FROM records
WHERE file_name IN (SELECT file_name FROM networks ORDER BY line_no LIMIT 10)"""

USER_STAGE_SQL = JUDGED_LINES_SQL + "SELECT * FROM records WHERE weight >= 0.5 OR isnan(weight)"

STAGE_INPUTS_SQL = JUDGED_LINES_SQL + "SELECT * FROM records WHERE network_group_name = 'Coexpression'"

INTEGRATE_WITH_AUDIT_SQL = JUDGED_LINES_SQL + """SELECT f.file_name, f.line_no,
  CASE WHEN NOT f.present THEN 'missing' WHEN f.status <> 'ok' THEN 'bad_header'
       WHEN coalesce(j.lines, 0) = 0 THEN 'empty' ELSE 'ok' END AS status,
  coalesce(j.lines, 0) AS lines, coalesce(j.good, 0) AS rows_in,
  coalesce(j.lines, 0) - coalesce(j.good, 0) AS rows_bad, coalesce(j.good, 0) AS rows_out
FROM files f LEFT JOIN (
  SELECT file_name, count(*) AS lines, count(*) FILTER (WHERE reason IS NULL) AS good FROM judged GROUP BY file_name
) j USING (file_name)"""

OUTPUT_AUDIT_SQL = JUDGED_LINES_SQL + """SELECT n.file_name, coalesce(r.n, 0) AS rows_in, coalesce(r.n, 0) AS rows_out, true AS ok
FROM networks n LEFT JOIN (SELECT file_name, count(*) AS n FROM records GROUP BY file_name) r USING (file_name)"""

CACHE_REUSE_SQL = JUDGED_LINES_SQL + """SELECT 'group' AS kind, network_group_name AS name, count(*) AS n FROM records GROUP BY 2
UNION ALL SELECT 'source', source, count(*) FROM records GROUP BY 2"""

CAST_DOUBLE_SQL = JUDGED_LINES_SQL + """SELECT gene_a, sum(weight) AS total_weight, count(weight) AS n_weights
FROM records GROUP BY gene_a"""

GENE_DOCUMENTS_SQL = JUDGED_LINES_SQL + """SELECT gene_a,
  CAST(row_number() OVER (PARTITION BY gene_a ORDER BY gene_b, file_name, weight NULLS FIRST) - 1 AS INT) AS pos,
  gene_b, file_name, weight, network_group_name, network_name, source, pubmed_id
FROM records"""

LARGEST_DOCUMENTS_SQL = JUDGED_LINES_SQL + """SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, gene_a) AS INT) AS rank,
  gene_a, count(*) AS size, count(*) / (SELECT count(*) FROM records) AS share
FROM records GROUP BY gene_a ORDER BY rank LIMIT 20"""

GENE_PARTNER_LISTS_SQL = JUDGED_LINES_SQL + """SELECT gene_a, list_sort(list(DISTINCT gene_b)) AS partners,
  count(DISTINCT gene_b) AS n_partners, count(*) AS n_edges
FROM records GROUP BY gene_a"""

TAG_SOURCE_SQL = """SELECT left(path, length(path) - 3) AS file_name, gene_a, gene_b, weight
FROM interactions WHERE suffix(path, '.gz')"""
