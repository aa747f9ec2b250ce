"""Named queries for reading and checking the inputs before and during a run."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edgeweave.functions import rules
from edgeweave.operators import catalog as cat
from edgeweave.operators.lines import enriched_edges, file_lines, judged_lines, selected_files, typed_lines
from edgeweave.plans.job import integrate as run_job
from edgeweave.queries.common import JUDGED_LINES_SQL, SUFFIX, file_status_sql, inputs_of, judged_lines_sql, records_of
from edgeweave.session import new_run_dir


def _catalog_file_at(spark: SparkSession, folder: str, rank: int) -> str:
    """The file_name of the catalog row with the ``rank``-th smallest line_no."""
    rows = inputs_of(spark, folder).catalog.orderBy("line_no").select("file_name").limit(rank).collect()
    if len(rows) < rank:
        raise ValueError(f"the catalog has fewer than {rank} rows")
    return rows[rank - 1].file_name


def tsv_scan(spark: SparkSession, folder: str) -> DataFrame:
    """The endpoints of the first catalog file, read as text after checking
    that it is stored and starts with the edge header."""
    name = _catalog_file_at(spark, folder, 1)
    return file_lines(inputs_of(spark, folder), name, SUFFIX).select("gene_a", "gene_b")


def edge_scan(spark: SparkSession, folder: str) -> DataFrame:
    """The second catalog file with typed weights and a flag for unusable lines."""
    name = _catalog_file_at(spark, folder, 2)
    return typed_lines(file_lines(inputs_of(spark, folder), name, SUFFIX))


def catalog_scan(spark: SparkSession, folder: str) -> DataFrame:
    """The catalog with its line order, after checking its file names."""
    catalog = inputs_of(spark, folder).catalog
    cat.check_catalog(catalog)
    return catalog


def compressed_scan(spark: SparkSession, folder: str) -> DataFrame:
    """The job's records when the catalog's files are matched with suffix '.bz2'."""
    return enriched_edges(inputs_of(spark, folder), ".bz2")


def manifest_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Every line of every stored catalog file, raw, in one pass."""
    inputs = inputs_of(spark, folder)
    judged = judged_lines(inputs, selected_files(inputs, SUFFIX))
    return judged.select("file_name", "gene_a", "gene_b", "weight")


def manifest_files(spark: SparkSession, folder: str) -> DataFrame:
    """Catalog file names with their 1-based position in line order."""
    return cat.manifest_positions(inputs_of(spark, folder).catalog)


def first_n_files(spark: SparkSession, folder: str) -> DataFrame:
    """Raw lines of the first three catalog files that are stored with a valid header."""
    inputs = inputs_of(spark, folder)
    judged = judged_lines(inputs, selected_files(inputs, SUFFIX, max_files=3))
    return judged.where(F.col("status") == F.lit("ok")).select("file_name", "gene_a", "gene_b", "weight")


def validate_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Catalog rows whose file name is empty, has a slash, is hidden or repeated."""
    return cat.catalog_problems(inputs_of(spark, folder).catalog)


def validate_headers(spark: SparkSession, folder: str) -> DataFrame:
    """Each catalog file's presence and header status, before any line is read."""
    inputs = inputs_of(spark, folder)
    files = cat.file_status(inputs.catalog, inputs.listing, SUFFIX)
    return files.select("file_name", "path", "status", "header_line")


def folder_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """The catalog matched against the folder listing."""
    inputs = inputs_of(spark, folder)
    return cat.folder_reconciliation(inputs.catalog, inputs.listing, SUFFIX)


def quarantine_bad_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The job's quarantine table, read back from next to its output."""
    result = run_job(spark, inputs_of(spark, folder), new_run_dir(spark, "quarantine"))
    return spark.read.parquet(result.quarantine)


def _valid_file_lines(spark: SparkSession, folder: str) -> DataFrame:
    inputs = inputs_of(spark, folder)
    judged = judged_lines(inputs, selected_files(inputs, SUFFIX))
    return judged.where(F.col("status") == F.lit("ok"))


def duplicate_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines written two or more times in the same file, compared as raw text."""
    lines = _valid_file_lines(spark, folder)
    counted = lines.groupBy("file_name", "gene_a", "gene_b", "weight").agg(F.count(F.lit(1)).alias("copies"))
    return counted.where(F.col("copies") >= 2)


def weight_formats(spark: SparkSession, folder: str) -> DataFrame:
    """How each valid file writes its weights, counted per format."""
    lines = _valid_file_lines(spark, folder)
    return lines.groupBy("file_name", rules.weight_format("weight").alias("format")).agg(
        F.count(F.lit(1)).alias("lines")
    )


def gene_id_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Raw gene ids that collapse to the same id once trimmed and upper-cased."""
    records = records_of(spark, folder)
    ids = records.select(F.explode(F.array("gene_a", "gene_b")).alias("gene"))
    per_id = ids.groupBy("gene").agg(F.count(F.lit(1)).alias("occurrences"))
    per_id = per_id.withColumn("canonical", F.upper(F.trim("gene")))
    shared = per_id.groupBy("canonical").agg(F.count(F.lit(1)).alias("_variants")).where(F.col("_variants") >= 2)
    return per_id.join(shared, "canonical").select("gene", "canonical", "occurrences")


TSV_SCAN_SQL = """SELECT gene_a, gene_b FROM interactions
WHERE path = (SELECT file_name || '.gz' FROM networks ORDER BY line_no LIMIT 1)"""

EDGE_SCAN_SQL = JUDGED_LINES_SQL + """SELECT gene_a, gene_b,
  CASE WHEN reason IS NOT NULL OR t = '' THEN NULL
       WHEN lower(t) IN ('nan', '+nan', '-nan') THEN CAST('NaN' AS DOUBLE)
       WHEN lower(t) IN ('infinity', '+infinity') THEN CAST('Infinity' AS DOUBLE)
       WHEN lower(t) = '-infinity' THEN CAST('-Infinity' AS DOUBLE)
       ELSE CAST(t AS DOUBLE) END AS weight,
  reason IS NOT NULL AS bad
FROM judged WHERE line_no = (SELECT line_no FROM networks ORDER BY line_no LIMIT 1 OFFSET 1)"""

CATALOG_SCAN_SQL = "SELECT file_name, line_no, network_group_name, network_name, source, pubmed_id FROM networks"

MANIFEST_SCAN_SQL = JUDGED_LINES_SQL + "SELECT file_name, gene_a, gene_b, weight FROM judged"

MANIFEST_FILES_SQL = "SELECT file_name, row_number() OVER (ORDER BY line_no) AS position FROM networks"

FIRST_N_FILES_SQL = JUDGED_LINES_SQL + """SELECT file_name, gene_a, gene_b, weight FROM judged
WHERE status = 'ok' AND file_name IN (SELECT file_name FROM networks ORDER BY line_no LIMIT 3)"""

VALIDATE_CATALOG_SQL = """SELECT file_name, line_no, problem FROM (
  SELECT file_name, line_no, 'empty' AS problem FROM networks WHERE file_name IS NULL OR length(file_name) = 0
  UNION ALL SELECT file_name, line_no, 'slash' FROM networks WHERE contains(file_name, '/')
  UNION ALL SELECT file_name, line_no, 'hidden' FROM networks WHERE starts_with(file_name, '_') OR starts_with(file_name, '.')
  UNION ALL SELECT file_name, line_no, 'repeated' FROM networks
    WHERE file_name IN (SELECT file_name FROM networks GROUP BY file_name HAVING count(*) > 1))"""

VALIDATE_HEADERS_SQL = "WITH" + file_status_sql() + " SELECT file_name, path, status, header_line FROM files"

QUARANTINE_BAD_LINES_SQL = JUDGED_LINES_SQL + "SELECT file_name, gene_a, gene_b, weight, reason FROM judged WHERE reason IS NOT NULL"

DUPLICATE_LINES_SQL = JUDGED_LINES_SQL + """SELECT file_name, gene_a, gene_b, weight, count(*) AS copies
FROM judged WHERE status = 'ok' GROUP BY ALL HAVING count(*) >= 2"""

WEIGHT_FORMATS_SQL = JUDGED_LINES_SQL + r"""SELECT file_name,
  CASE WHEN weight IS NULL THEN 'missing' WHEN t = '' THEN 'empty'
       WHEN regexp_full_match(lower(t), '[+-]?nan') THEN 'nan'
       WHEN regexp_full_match(lower(t), '[+-]?infinity') THEN 'infinity'
       WHEN NOT regexp_full_match(t, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN 'unreadable'
       WHEN t <> weight THEN 'padded'
       WHEN contains(lower(t), 'e') THEN 'exponent' ELSE 'decimal' END AS format,
  count(*) AS lines
FROM judged WHERE status = 'ok' GROUP BY ALL"""

GENE_ID_VARIANTS_SQL = JUDGED_LINES_SQL + """, ids AS (
  SELECT gene, count(*) AS occurrences FROM (SELECT gene_a AS gene FROM records UNION ALL SELECT gene_b FROM records) GROUP BY gene
)
SELECT gene, upper(trim(gene, ' ')) AS canonical, occurrences FROM ids
WHERE upper(trim(gene, ' ')) IN (SELECT upper(trim(gene, ' ')) FROM ids GROUP BY 1 HAVING count(*) >= 2)"""

COMPRESSED_SCAN_SQL = judged_lines_sql(".bz2") + "SELECT * FROM records"

FOLDER_RECONCILIATION_SQL = """WITH names AS (SELECT DISTINCT file_name FROM networks WHERE file_name IS NOT NULL),
listed AS (SELECT file_name || '.gz' AS key, file_name FROM names),
other AS (SELECT key, min(file_name) AS file_name FROM (
  SELECT file_name AS key, file_name FROM names UNION ALL SELECT file_name || '.bz2', file_name FROM names) GROUP BY key),
classified AS (
  SELECT i.path, l.file_name AS listed_name, o.file_name AS other_name,
    CASE WHEN starts_with(i.path, '_') OR starts_with(i.path, '.') THEN 'hidden'
         WHEN l.file_name IS NOT NULL THEN 'listed'
         WHEN i.path = 'networks.txt.gz' THEN 'catalog'
         WHEN o.file_name IS NOT NULL THEN 'other_suffix' ELSE 'unlisted' END AS status
  FROM input_files i LEFT JOIN listed l ON l.key = i.path LEFT JOIN other o ON o.key = i.path)
SELECT path, CASE WHEN status IN ('listed', 'other_suffix') THEN coalesce(listed_name, other_name) END AS file_name, status
FROM classified
UNION ALL
SELECT file_name || '.gz', file_name, 'missing' FROM names WHERE file_name || '.gz' NOT IN (SELECT path FROM input_files)"""
