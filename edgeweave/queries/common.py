"""Shared pieces of the named queries over a folder of input tables.

Each named query is a function ``(spark, folder) -> DataFrame`` that reads the
tables in ``folder`` and runs one operator or job. The SQL constants are
independent statements of what the queries return, in DuckDB's dialect, over
the same tables registered as views under their names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from edgeweave.operators.lines import enriched_edges
from edgeweave.sources.tables import Inputs, read_inputs

# The job's default compression suffix.
SUFFIX = ".gz"


def inputs_of(spark: SparkSession, folder: str) -> Inputs:
    return read_inputs(spark, folder)


def records_of(spark: SparkSession, folder: str, suffix: str = SUFFIX, max_files: int = 0) -> DataFrame:
    """The job's enriched records for the tables in ``folder``, in memory."""
    return enriched_edges(inputs_of(spark, folder), suffix, max_files)


def file_status_sql(suffix: str = SUFFIX) -> str:
    """CTE ``files``: every catalog row with its stored path and header status."""
    return f"""
files AS (
  SELECT n.*, n.file_name || '{suffix}' AS path, f.header_line, f.modified_at,
         f.path IS NOT NULL AS present,
         CASE WHEN f.path IS NULL THEN 'missing'
              WHEN f.header_line IS NULL THEN 'no_header'
              WHEN lower(CASE WHEN f.header_line[1] = chr(65279) THEN f.header_line[2:] ELSE f.header_line END)
                   = 'gene_a' || chr(9) || 'gene_b' || chr(9) || 'weight' THEN 'ok'
              ELSE 'bad_header' END AS status
  FROM networks n LEFT JOIN input_files f ON f.path = n.file_name || '{suffix}'
)"""


def judged_lines_sql(suffix: str = SUFFIX) -> str:
    """CTEs ``files``, ``judged`` (every line of a present catalog file with its
    verdict) and ``records`` (the job's output rows), for all catalog files."""
    return (
        "WITH"
        + file_status_sql(suffix)
        + r""",
judged AS (
  SELECT f.file_name, f.line_no, f.status, i.gene_a, i.gene_b, i.weight, trim(i.weight, ' ') AS t,
         f.network_group_name, f.network_name, f.source, f.pubmed_id,
         CASE WHEN f.status <> 'ok' THEN 'bad_header'
              WHEN i.gene_a IS NULL OR i.gene_b IS NULL OR i.weight IS NULL THEN 'missing_cell'
              WHEN trim(i.weight, ' ') = '' THEN NULL
              WHEN regexp_full_match(trim(i.weight, ' '), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN NULL
              WHEN regexp_full_match(lower(trim(i.weight, ' ')), '[+-]?(nan|infinity)') THEN NULL
              ELSE 'bad_weight' END AS reason
  FROM interactions i JOIN files f ON i.path = f.path
  WHERE f.present
),
records AS (
  SELECT file_name, gene_a, gene_b,
         CASE WHEN t = '' THEN NULL
              WHEN lower(t) IN ('nan', '+nan', '-nan') THEN CAST('NaN' AS DOUBLE)
              WHEN lower(t) IN ('infinity', '+infinity') THEN CAST('Infinity' AS DOUBLE)
              WHEN lower(t) = '-infinity' THEN CAST('-Infinity' AS DOUBLE)
              ELSE CAST(t AS DOUBLE) END AS weight,
         network_group_name, network_name, source, pubmed_id
  FROM judged WHERE reason IS NULL
)
"""
    )


JUDGED_LINES_SQL = judged_lines_sql(SUFFIX)
