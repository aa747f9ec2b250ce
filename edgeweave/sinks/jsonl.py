"""Gzipped JSON Lines output and the Parquet stage.

Writes go to a folder that must not exist yet unless the caller asks to
overwrite or append. Nulls are left out of the JSON objects; reading back
always passes the declared schema, so pubmed ids stay text and NaN and
Infinity come back as numbers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from edgeweave import schemas
from edgeweave.session import setting

# The job's default ceiling on output part files.
DEFAULT_MAX_OUTPUT_FILES = 128

# Folders a task may write to at the same time. Up to that many, its rows needn't be sorted by folder first.
OPEN_FOLDERS = 32

# Column that names the folders of a stage.
STAGE_FOLDER = "stage_folder"


def cap_partitions(df: DataFrame, max_files: int | None) -> DataFrame:
    """Bring the rows into at most ``max_files`` partitions, so that a write makes at most as many part files.

    Where that many tasks keep every core busy, each takes over whole
    partitions and no row moves. A smaller cap leaves cores without a file to
    write; then what comes before keeps its own, wider partitioning and the rows
    are dealt out to the writers. ``None`` means no cap.
    """
    if max_files is None:
        return df
    if max_files < 1:
        raise ValueError("max_files must be at least 1")
    if max_files >= df.sparkSession.sparkContext.defaultParallelism:
        return df.coalesce(max_files)
    return df.repartition(max_files)


def write_jsonl(df: DataFrame, path: str, max_files: int | None = DEFAULT_MAX_OUTPUT_FILES, mode: str = "errorifexists") -> str:
    """Write records as gzipped JSON Lines part files into ``path``."""
    (
        cap_partitions(df, max_files)
        .write.mode(mode)
        .option("compression", "gzip")
        .option("ignoreNullFields", "true")
        .json(path)
    )
    return path


def read_jsonl(spark: SparkSession, path: str, schema=schemas.EDGE_RECORD) -> DataFrame:
    """Read JSON Lines output back with its declared schema."""
    return spark.read.schema(schema).option("mode", "FAILFAST").json(path)


def write_stage(df: DataFrame, path: str, partition_by: str = "network_group_name", mode: str = "errorifexists") -> str:
    """Write records as Parquet, one folder per value of ``partition_by``.

    No shuffle and no sort: each task keeps one file open per group value it
    holds, and a group holding a large share of the rows is still written by
    many tasks. Rows of further groups, beyond OPEN_FOLDERS, are sorted.
    Folders are named by a copy of the value behind "=", because a folder name
    can't tell an empty value from null; the files keep the column itself.
    """
    rows = df.withColumn(STAGE_FOLDER, F.concat(F.lit("="), F.col(partition_by)))
    with setting(df.sparkSession, "spark.sql.maxConcurrentOutputFileWriters", str(OPEN_FOLDERS)):
        rows.write.mode(mode).partitionBy(STAGE_FOLDER).parquet(path)
    return path


def read_stage(spark: SparkSession, path: str, schema=schemas.EDGE_RECORD, group: str | None = None) -> DataFrame:
    """Read a Parquet stage back in the record column order; with ``group``
    only that value's folder is read."""
    staged = spark.read.schema(StructType([*schema.fields, StructField(STAGE_FOLDER, StringType())])).parquet(path)
    if group is not None:
        staged = staged.where(F.col(STAGE_FOLDER) == "=" + group)
    return staged.select(*[f.name for f in schema.fields])
