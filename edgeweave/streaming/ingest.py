"""Structured Streaming versions of the job: lines, listings and catalog
events consumed as they arrive.

Every stream joins its micro-batches to static tables of at most one row per
catalog network (broadcast after the catalog's size check) and writes with
``foreachBatch``. A micro-batch writes into its own sub-folder
``batch=<id>`` and finishes with a ``_SUCCESS`` marker; a batch replayed after
a restart finds its marker and writes nothing again, so restarting from the
checkpoint neither loses nor repeats a line. Readers take the whole folder.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edgeweave import schemas
from edgeweave.operators.catalog import CATALOG_FILE, merge_catalog
from edgeweave.operators.lines import good_edges, judged_lines, quarantined, selected_files
from edgeweave.session import bounded
from edgeweave.sinks.jsonl import DEFAULT_MAX_OUTPUT_FILES, cap_partitions
from edgeweave.sources.tables import Inputs


def read_stream(
    spark: SparkSession, folder: str, schema, pattern: str | None = None, files_per_trigger: int | None = None
) -> DataFrame:
    """Parquet files landing in ``folder`` read as a stream with a declared
    schema; ``pattern`` keeps only file names matching that glob. A micro-batch
    takes all files that have landed, or ``files_per_trigger`` at most."""
    reader = spark.readStream.schema(schema)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    if pattern:
        reader = reader.option("pathGlobFilter", pattern)
    return reader.parquet(folder)


def is_folder(spark: SparkSession, path: str) -> bool:
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    files = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return files.exists(p) and files.getFileStatus(p).isDirectory()


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def batch_dir(folder: str, batch_id: int) -> str:
    return f"{folder.rstrip('/')}/batch={batch_id:012d}"


def write_once(df: DataFrame, folder: str, batch_id: int, fmt: str = "parquet", max_files: int | None = None) -> None:
    """Write one micro-batch's rows into its own sub-folder unless an earlier
    attempt of the same batch already completed it."""
    target = batch_dir(folder, batch_id)
    if _exists(df.sparkSession, target + "/_SUCCESS"):
        return
    writer = cap_partitions(df, max_files).write.mode("overwrite")
    if fmt == "json":
        writer.option("compression", "gzip").option("ignoreNullFields", "true").json(target)
    else:
        writer.parquet(target)


def _run(stream: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint: str, once: bool = True):
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    query = (writer.trigger(availableNow=True) if once else writer).start()
    if once:
        query.awaitTermination()
    return query


def judged_stream(inputs: Inputs, lines_stream: DataFrame, suffix: str = ".gz") -> DataFrame:
    """The stream of lines, each with its verdict and provenance, by the batch job's rules."""
    selection = selected_files(inputs, suffix)
    return judged_lines(Inputs(inputs.catalog, inputs.listing, lines_stream), selection)


def ingest_edges(
    inputs: Inputs,
    lines_stream: DataFrame,
    output: str,
    quarantine: str,
    checkpoint: str,
    suffix: str = ".gz",
    max_output_files: int | None = DEFAULT_MAX_OUTPUT_FILES,
    once: bool = True,
):
    """Validate and enrich streamed lines: good records to gzipped JSON Lines
    under ``output``, unusable lines with their reason to Parquet under
    ``quarantine``, both from one pass over each micro-batch."""
    judged = judged_stream(inputs, lines_stream, suffix)

    def handle(batch: DataFrame, batch_id: int) -> None:
        kept = batch.persist()
        try:
            write_once(quarantined(kept), quarantine, batch_id)
            write_once(good_edges(kept), output, batch_id, fmt="json", max_files=max_output_files)
        finally:
            kept.unpersist()

    return _run(judged, handle, checkpoint, once)


def read_ingested(spark: SparkSession, output: str) -> DataFrame:
    return spark.read.schema(schemas.EDGE_RECORD).json(output).select(*schemas.EDGE_COLUMNS)


def read_quarantine(spark: SparkSession, quarantine: str) -> DataFrame:
    cols = [f.name for f in schemas.QUARANTINE_RECORD.fields]
    return spark.read.schema(schemas.QUARANTINE_RECORD).parquet(quarantine).select(*cols)


def network_counts(
    inputs: Inputs, lines_stream: DataFrame, output: str, checkpoint: str, suffix: str = ".gz", once: bool = True
):
    """Running good and bad line counts per network, kept as streaming state
    (one row per network) and written as updated rows per micro-batch."""
    judged = judged_stream(inputs, lines_stream, suffix)
    counts = judged.groupBy("file_name", "network_group_name").agg(
        F.count(F.when(F.col("reason").isNull(), 1)).alias("edges"),
        F.count(F.when(F.col("reason").isNotNull(), 1)).alias("bad_lines"),
    )

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_once(batch.withColumn("version", F.lit(batch_id).cast("bigint")), output, batch_id)

    writer = counts.writeStream.outputMode("update").foreachBatch(handle).option("checkpointLocation", checkpoint)
    query = (writer.trigger(availableNow=True) if once else writer).start()
    if once:
        query.awaitTermination()
    return query


def read_network_counts(spark: SparkSession, output: str) -> DataFrame:
    """The latest count of each network."""
    rows = spark.read.schema("file_name string, network_group_name string, edges bigint, bad_lines bigint, version bigint").parquet(output)
    latest = rows.groupBy("file_name").agg(
        F.max_by(F.struct("network_group_name", "edges", "bad_lines"), "version").alias("_r")
    )
    return latest.select("file_name", "_r.*")


def arrival_windows(
    catalog: DataFrame, listing_stream: DataFrame, output: str, checkpoint: str, suffix: str = ".gz", once: bool = True
):
    """Per-hour counts of landed files, from the folder listing as a stream.

    Each micro-batch adds partial counts for the hours it touches, so a file
    listed however late is still counted and no state grows with time; the
    reader sums the partials.
    """
    names = bounded(catalog.select(F.concat("file_name", F.lit(suffix)).alias("_catalog_path")).distinct())
    tagged = listing_stream.join(names, F.col("path") == F.col("_catalog_path"), "left")

    def handle(batch: DataFrame, batch_id: int) -> None:
        partial = batch.groupBy(F.window("modified_at", "1 hour")["start"].alias("window_start")).agg(
            F.count(F.lit(1)).alias("files"), F.count("_catalog_path").alias("catalog_files")
        )
        write_once(partial, output, batch_id)

    return _run(tagged, handle, checkpoint, once)


def read_arrival_windows(spark: SparkSession, output: str) -> DataFrame:
    partials = spark.read.schema("window_start timestamp, files bigint, catalog_files bigint").parquet(output)
    return partials.groupBy("window_start").agg(
        F.sum("files").cast("bigint").alias("files"), F.sum("catalog_files").cast("bigint").alias("catalog_files")
    )


EVENT_COLUMNS = [f.name for f in schemas.CATALOG_UPDATES.fields]


def winning_events(events: DataFrame) -> DataFrame:
    """Per file_name the deciding event, full row kept (see ``merge_catalog``)."""
    order = F.struct(
        F.col("updated_at").alias("u"),
        F.col("received_at").alias("r"),
        (F.col("action") == F.lit("delete")).alias("d"),
        F.col("network_name").alias("n"),
    )
    row = F.struct(*[F.col(c) for c in EVENT_COLUMNS])
    return events.dropDuplicates().groupBy("file_name").agg(F.max_by(row, order).alias("_w")).select("_w.*")


def _latest_version(spark: SparkSession, folder: str, schema: str) -> DataFrame | None:
    """The newest completed version below ``folder``, also if it has no rows."""
    pattern = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{folder.rstrip('/')}/batch=*/_SUCCESS")
    done = pattern.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(pattern)
    if not done:
        return None
    return spark.read.schema(schema).parquet(max(d.getPath().getParent().toString() for d in done))


CATALOG_STATE = "file_name string, line_no bigint, network_group_name string, network_name string, source string, pubmed_id string, updated_at timestamp"
CATALOG_COLUMNS = ["file_name", "line_no", *schemas.PROVENANCE, "updated_at"]
EVENT_STATE = "file_name string, action string, updated_at timestamp, received_at timestamp, network_group_name string, network_name string, source string, pubmed_id string"


def catalog_updates(catalog: DataFrame, events_stream: DataFrame, state: str, current: str, checkpoint: str, once: bool = True):
    """Merge streamed catalog events into a current catalog table.

    The state keeps the winning event of every network (deletes included), so
    an event older than a network's current state never overwrites it. Each
    micro-batch writes a new version of the state and of the catalog, both
    tables of one row per network.
    """
    spark = catalog.sparkSession

    def handle(batch: DataFrame, batch_id: int) -> None:
        target = batch_dir(current, batch_id)
        if _exists(spark, target + "/_SUCCESS"):
            return
        previous = _latest_version(spark, state, EVENT_STATE)
        events = batch.select(*EVENT_COLUMNS)
        if previous is not None:
            events = events.unionByName(previous.select(*EVENT_COLUMNS))
        write_once(winning_events(events), state, batch_id)
        merged = merge_catalog(catalog, spark.read.parquet(batch_dir(state, batch_id)))
        write_once(merged.select(*CATALOG_COLUMNS), current, batch_id)

    return _run(events_stream, handle, checkpoint, once)


def read_current_catalog(spark: SparkSession, current: str) -> DataFrame:
    latest = _latest_version(spark, current, CATALOG_STATE)
    if latest is None:
        return spark.createDataFrame([], CATALOG_STATE)
    return latest
