"""Runs that add to an existing output: resuming a stopped run, and later arrivals.

For an output whose networks are replaced when their files change, see
:mod:`edgeweave.plans.versions`.

A resumable output folder holds one sub-folder per committed batch,
``batch=<id>``, each a complete write of gzipped JSON Lines parts. Next to it a
ledger (Parquet) lists, per batch, the catalog files it covers and the
cut-off time of the run. A batch counts only once its ledger rows are
written, and the ledger is appended only after Spark has committed the
batch's parts; a run stopped in between leaves a folder no reader admits,
and its files are processed again by the next run under a new batch id.
Earlier batches are never rewritten.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from edgeweave import schemas
from edgeweave.operators.catalog import check_catalog, file_status
from edgeweave.operators.lines import Selection, good_edges, judged_lines, missing_files, quarantined
from edgeweave.session import bounded
from edgeweave.sinks.jsonl import DEFAULT_MAX_OUTPUT_FILES, read_jsonl, write_jsonl
from edgeweave.sources.tables import Inputs

# A run that found nothing to do has a row without batch and file_name.
LEDGER_SCHEMA = "batch string, file_name string, cutoff timestamp, committed_at timestamp"

# Output records as read from the folder, with the batch taken from the sub-folder name.
BATCHED_RECORD = StructType(list(schemas.EDGE_RECORD.fields) + [StructField("batch", StringType())])


@dataclass(frozen=True)
class BatchResult:
    output: str
    batch: str | None
    files: int


def ledger_path(output: str) -> str:
    return f"{output.rstrip('/')}_ledger"


def read_ledger(spark: SparkSession, output: str) -> DataFrame:
    """The committed batches of a resumable output; empty before the first."""
    path = ledger_path(output)
    try:
        return spark.read.schema(LEDGER_SCHEMA).parquet(path)
    except Exception as err:
        if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
            return spark.createDataFrame([], LEDGER_SCHEMA)
        raise


def read_committed(spark: SparkSession, output: str) -> DataFrame:
    """All committed records of a resumable output, as one folder."""
    ledger = read_ledger(spark, output).select("batch").distinct()
    try:
        parts = spark.read.schema(BATCHED_RECORD).json(output)
    except Exception as err:
        if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
            return spark.createDataFrame([], schemas.EDGE_RECORD)
        raise
    return parts.join(bounded(ledger), "batch", "left_semi").select(*schemas.EDGE_COLUMNS)


def read_batch(spark: SparkSession, output: str, batch: str) -> DataFrame:
    """The records of one committed batch."""
    return read_jsonl(spark, f"{output.rstrip('/')}/batch={batch}")


def run_batch(
    spark: SparkSession,
    inputs: Inputs,
    output: str,
    select=None,
    suffix: str = ".gz",
    cutoff: datetime | None = None,
    max_output_files: int | None = DEFAULT_MAX_OUTPUT_FILES,
) -> BatchResult:
    """Process the catalog files ``select`` keeps that no committed batch covers,
    as one new batch appended to ``output``.

    ``select`` maps the catalog-with-file-status table (path, present,
    modified_at, status, ...) to the rows to process; by default every row.
    Rejected lines and missing files go to Parquet folders next to ``output``,
    one sub-folder a batch. Returns the new batch id, or None when nothing was
    left to do.
    """
    rows = check_catalog(inputs.catalog)
    files = file_status(inputs.catalog, inputs.listing, suffix, rows=rows)
    if select is not None:
        files = select(files)
    done = read_ledger(spark, output).select("file_name").distinct()
    todo = files.join(bounded(done, rows=rows), "file_name", "left_anti")
    todo = todo.cache()
    try:
        names = todo.where("present").count()
        if names == 0:
            # The run itself is recorded, with its cut-off time.
            nothing = spark.range(1).select(F.lit(None).cast("string").alias("batch"), F.lit(None).cast("string").alias("file_name"))
            nothing = nothing.select("*", F.lit(cutoff).cast("timestamp").alias("cutoff"), F.current_timestamp().alias("committed_at"))
            nothing.write.mode("append").parquet(ledger_path(output))
            return BatchResult(output, None, 0)
        batch = datetime.now(timezone.utc).replace(tzinfo=None).strftime("%Y%m%dT%H%M%S") + "-" + uuid.uuid4().hex[:8]
        judged = judged_lines(inputs, Selection(todo, rows))
        records = good_edges(judged)
        write_jsonl(records.select(*schemas.EDGE_COLUMNS), f"{output.rstrip('/')}/batch={batch}", max_output_files)
        quarantined(judged).write.parquet(f"{output.rstrip('/')}_quarantine/batch={batch}")
        missing_files(todo).write.parquet(f"{output.rstrip('/')}_missing/batch={batch}")
        # A missing file stays open, so that a later run takes it once it has landed.
        entries = todo.where("present").select(
            F.lit(batch).alias("batch"),
            "file_name",
            F.lit(cutoff).cast("timestamp").alias("cutoff"),
            F.current_timestamp().alias("committed_at"),
        )
        entries.coalesce(1).write.mode("append").parquet(ledger_path(output))
        return BatchResult(output, batch, names)
    finally:
        todo.unpersist()


def first_files_selector(max_files: int):
    """Selector of the first ``max_files`` catalog rows by line order (0: all)."""

    def select(files: DataFrame) -> DataFrame:
        if not max_files:
            return files
        return files.orderBy(F.col("line_no").asc_nulls_last()).limit(max_files)

    return select


def arrived_after_selector(cutoff: datetime):
    """Selector of catalog files stored after ``cutoff`` (modified_at strictly later)."""

    def select(files: DataFrame) -> DataFrame:
        return files.where(F.col("present") & (F.col("modified_at") > F.lit(cutoff).cast("timestamp")))

    return select
