"""Named queries running the streaming jobs over a folder of input tables.

Each runs its stream until the input is consumed (``availableNow``) and
returns the sink read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from edgeweave import schemas
from edgeweave.queries.common import JUDGED_LINES_SQL, SUFFIX, inputs_of
from edgeweave.session import new_run_dir
from edgeweave.sources.tables import read_catalog
from edgeweave.streaming import ingest


def _stream(spark: SparkSession, folder: str, name: str, schema) -> DataFrame:
    """The table ``name`` of ``folder``, a file or a folder of files, read as a stream of landing files."""
    path = f"{folder.rstrip('/')}/{name}.parquet"
    if ingest.is_folder(spark, path):
        return ingest.read_stream(spark, path, schema)
    return ingest.read_stream(spark, folder, schema, pattern=f"{name}.parquet")


def stream_ingest_edges(spark: SparkSession, folder: str) -> DataFrame:
    run = new_run_dir(spark, "stream-ingest")
    lines = _stream(spark, folder, "interactions", schemas.LINES)
    ingest.ingest_edges(inputs_of(spark, folder), lines, f"{run}/output", f"{run}/quarantine", f"{run}/checkpoint", SUFFIX)
    return ingest.read_ingested(spark, f"{run}/output")


def stream_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    run = new_run_dir(spark, "stream-quarantine")
    lines = _stream(spark, folder, "interactions", schemas.LINES)
    ingest.ingest_edges(inputs_of(spark, folder), lines, f"{run}/output", f"{run}/quarantine", f"{run}/checkpoint", SUFFIX)
    return ingest.read_quarantine(spark, f"{run}/quarantine")


def stream_network_counts(spark: SparkSession, folder: str) -> DataFrame:
    run = new_run_dir(spark, "stream-counts")
    lines = _stream(spark, folder, "interactions", schemas.LINES)
    ingest.network_counts(inputs_of(spark, folder), lines, f"{run}/counts", f"{run}/checkpoint", SUFFIX)
    return ingest.read_network_counts(spark, f"{run}/counts")


def stream_arrival_windows(spark: SparkSession, folder: str) -> DataFrame:
    run = new_run_dir(spark, "stream-arrivals")
    listing = _stream(spark, folder, "input_files", schemas.LISTING)
    ingest.arrival_windows(read_catalog(spark, folder), listing, f"{run}/windows", f"{run}/checkpoint", SUFFIX)
    return ingest.read_arrival_windows(spark, f"{run}/windows")


def stream_catalog_updates(spark: SparkSession, folder: str) -> DataFrame:
    run = new_run_dir(spark, "stream-catalog")
    events = _stream(spark, folder, "network_updates", schemas.CATALOG_UPDATES)
    ingest.catalog_updates(read_catalog(spark, folder), events, f"{run}/state", f"{run}/current", f"{run}/checkpoint")
    return ingest.read_current_catalog(spark, f"{run}/current")


STREAM_NETWORK_COUNTS_SQL = JUDGED_LINES_SQL + """SELECT file_name, network_group_name,
  count(*) FILTER (WHERE reason IS NULL) AS edges, count(*) FILTER (WHERE reason IS NOT NULL) AS bad_lines
FROM judged GROUP BY file_name, network_group_name"""

STREAM_ARRIVAL_WINDOWS_SQL = """SELECT date_trunc('hour', modified_at) AS window_start, count(*) AS files,
  count(*) FILTER (WHERE path IN (SELECT file_name || '.gz' FROM networks)) AS catalog_files
FROM input_files GROUP BY 1"""
