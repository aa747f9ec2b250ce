"""An output kept up to date network by network.

Each network's records lie in a folder of their own, one below it for every
version: ``<output>/network=<file_name>/version=<id>/`` with gzipped JSON
Lines. A ledger next to the output (Parquet) says which version is current, so a
run replaces one network by writing new files and then one row of the ledger.
No file is ever rewritten or removed, other networks keep theirs, and readers see
the old version until the ledger names the new one. A run that stops halfway
leaves files that no ledger row names; the next run does its work again.

The ledger also reports every run: per file its status, the records written and
the lines quarantined, and one row for the run itself, which stays even if the run
found nothing to do. :func:`superseded` lists the folders that are no longer
needed, for their owner to clear.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass
from datetime import datetime

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from edgeweave import schemas
from edgeweave.operators.catalog import catalog_changes, check_catalog, file_status
from edgeweave.operators.lines import Selection, good_edges, judged_lines, quarantined
from edgeweave.session import bounded, setting
from edgeweave.sinks.jsonl import OPEN_FOLDERS
from edgeweave.sources.tables import Inputs

# Rows without a file_name stand for the run itself.
LEDGER = (
    "run int, file_name string, version string, status string, modified_at timestamp, "
    "written bigint, quarantined bigint, cutoff timestamp, committed_at timestamp"
)
FOLDERS = [StructField("network", StringType()), StructField("version", StringType())]
VERSIONED_RECORD = StructType([*schemas.EDGE_RECORD.fields, *FOLDERS])


@dataclass(frozen=True)
class Run:
    """What one run did: its number, the version it wrote, and how many networks it handled."""

    number: int
    version: str
    files: int


def ledger_path(output: str) -> str:
    return f"{output.rstrip('/')}_runs"


def quarantine_path(output: str) -> str:
    return f"{output.rstrip('/')}_quarantine"


def read_ledger(spark: SparkSession, output: str) -> DataFrame:
    """Every run so far and what it did with each file; empty before the first."""
    try:
        return spark.read.schema(LEDGER).parquet(ledger_path(output))
    except AnalysisException as err:
        if err.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], LEDGER)


def latest(ledger: DataFrame) -> DataFrame:
    """Each network's last ledger row: at most one row per network ever listed."""
    rows = ledger.where("file_name is not null")
    return rows.groupBy("file_name").agg(F.max_by(F.struct("version", "status", "modified_at"), "run").alias("r")).select("file_name", "r.*")


def reports(spark: SparkSession, output: str) -> DataFrame:
    """Per run and file it handled: status, records written and lines quarantined."""
    return read_ledger(spark, output).where("file_name is not null").select("run", "file_name", "status", "written", "quarantined")


def _records(spark: SparkSession, output: str, versions: DataFrame) -> DataFrame:
    """The records of the versions given (file_name, version). Their names prune the folders when the scan is planned."""
    folders = [f"{r.file_name}/{r.version}" for r in versions.where("version is not null").select("file_name", "version").collect()]
    if not folders:
        return spark.createDataFrame([], VERSIONED_RECORD)
    found = spark.read.schema(VERSIONED_RECORD).option("mode", "FAILFAST").json(output)
    return found.where(F.concat_ws("/", "network", "version").isin(folders))


def read_current(spark: SparkSession, output: str) -> DataFrame:
    """The whole output as of now: one record per edge, each network in its current version."""
    return _records(spark, output, latest(read_ledger(spark, output))).select(schemas.EDGE_COLUMNS)


def superseded(spark: SparkSession, output: str) -> DataFrame:
    """Folders of versions that were committed once and are no longer current: file_name, version."""
    ledger = read_ledger(spark, output)
    return ledger.where("file_name is not null and version is not null").select("file_name", "version").subtract(latest(ledger).select("file_name", "version"))


def _new_version(spark: SparkSession, output: str) -> tuple[int, str]:
    number = (read_ledger(spark, output).agg(F.max("run")).first()[0] or 0) + 1
    return number, f"{number:06d}-{uuid.uuid4().hex[:8]}"


def _write(records: DataFrame, output: str, version: str) -> None:
    """Write records as one version of their networks.

    Rebalancing gathers small networks in few tasks and splits a network that
    holds a large share of the records, so files get a like size.
    """
    rows = records.select(*schemas.EDGE_COLUMNS, F.col("file_name").alias("network"), F.lit(version).alias("version"))
    writer = rows.hint("rebalance", "network").write.mode("append").partitionBy("network", "version")
    with setting(records.sparkSession, "spark.sql.maxConcurrentOutputFileWriters", str(OPEN_FOLDERS)):
        writer.option("compression", "gzip").option("ignoreNullFields", "true").json(output)


def _commit(spark: SparkSession, output: str, run: Run, handled: DataFrame, cutoff: datetime | None) -> Run:
    """Append the run and the files it handled (file_name, version, status, modified_at, quarantined) to the ledger.

    Written records are counted in the files themselves.
    """
    written = spark.createDataFrame([], "file_name string, written bigint")
    if run.files:
        stored = spark.read.schema(VERSIONED_RECORD).json(output).where(F.col("version") == run.version)
        written = stored.groupBy(F.col("network").alias("file_name")).agg(F.count(F.lit(1)).alias("written"))
    itself = spark.createDataFrame([(None, run.version, "run", None, 0)], "file_name string, version string, status string, modified_at timestamp, quarantined bigint")
    rows = itself.unionByName(handled).join(written, "file_name", "left").select(
        F.lit(run.number).alias("run"), "file_name", "version", "status", "modified_at", F.coalesce("written", F.lit(0)).cast("bigint").alias("written"),
        "quarantined", F.lit(cutoff).cast("timestamp").alias("cutoff"), F.current_timestamp().alias("committed_at"),
    )
    rows.coalesce(1).write.mode("append").parquet(ledger_path(output))
    return run


def update(spark: SparkSession, inputs: Inputs, output: str, suffix: str = ".gz", cutoff: datetime | None = None) -> Run:
    """Bring an output up to date with the input folder.

    Takes the catalog's files that no run has read yet and those stored anew since
    (later ``modified_at``); a network whose new file has no good line ends up
    without records. Files missing so far are looked for again. A file that has
    vanished keeps its last records. ``cutoff`` is recorded with the run.
    """
    rows = check_catalog(inputs.catalog)
    number, version = _new_version(spark, output)
    done = latest(read_ledger(spark, output)).select("file_name", F.col("status").alias("_was"), F.col("modified_at").alias("_at"))
    files = file_status(inputs.catalog, inputs.listing, suffix, rows=rows).join(bounded(done, rows=rows), "file_name", "left")
    unread = F.col("_was").isNull() | F.col("_was").isin("missing", "deleted")
    todo = files.where(unread | F.col("present") & (F.col("modified_at") > F.col("_at"))).drop("_was", "_at").cache()
    try:
        present = todo.where("present").count()
        bad = spark.createDataFrame([], "file_name string, quarantined bigint")
        if present:
            judged = judged_lines(inputs, Selection(todo, rows))
            _write(good_edges(judged), output, version)
            rejected = f"{quarantine_path(output)}/version={version}"
            quarantined(judged).write.parquet(rejected)
            bad = spark.read.parquet(rejected).groupBy("file_name").agg(F.count(F.lit(1)).alias("quarantined"))
        handled = todo.join(bad, "file_name", "left").select(
            "file_name",
            F.when(F.col("present"), F.lit(version)).alias("version"),
            F.when(F.col("status") == "no_header", "bad_header").otherwise(F.col("status")).alias("status"),
            "modified_at",
            F.coalesce("quarantined", F.lit(0)).cast("bigint").alias("quarantined"),
        )
        return _commit(spark, output, Run(number, version, present), handled, cutoff)
    finally:
        todo.unpersist()


def refresh(spark: SparkSession, output: str, catalog: DataFrame, merged: DataFrame) -> Run:
    """Give an output written under ``catalog`` the provenance of ``merged``.

    Only networks whose attributes changed are read and written anew; deleted
    ones lose their records by a ledger row alone.
    """
    number, version = _new_version(spark, output)
    now = latest(read_ledger(spark, output)).where("version is not null")
    changes = catalog_changes(catalog, merged).where("change <> 'added'").join(now, "file_name").cache()
    try:
        changed = changes.where("change = 'changed'").select("file_name", "version")
        n = changed.count()
        if n:
            old = _records(spark, output, changed).select("file_name", "gene_a", "gene_b", "weight")
            _write(old.join(bounded(merged.select("file_name", *schemas.PROVENANCE).join(changed, "file_name", "left_semi"), rows=n), "file_name"), output, version)
        gone = F.col("change") == "deleted"
        handled = changes.select(
            "file_name",
            F.when(~gone, F.lit(version)).alias("version"),
            F.when(gone, "deleted").otherwise(F.col("status")).alias("status"),
            "modified_at",
            F.lit(0).cast("bigint").alias("quarantined"),
        )
        return _commit(spark, output, Run(number, version, n), handled, None)
    finally:
        changes.unpersist()
