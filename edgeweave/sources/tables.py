"""Inputs of the job as tables: catalog, folder listing, raw lines, change events.

A folder of Parquet tables holds one input folder already listed and split
into lines (see :mod:`edgeweave.sources.folder` for reading the raw files
themselves). Every reader passes a declared schema.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edgeweave import schemas


@dataclass(frozen=True)
class Inputs:
    """The three inputs of one run. ``lines`` is the only large one."""

    catalog: DataFrame
    listing: DataFrame
    lines: DataFrame


def _read(spark: SparkSession, folder: str, name: str, schema) -> DataFrame:
    df = spark.read.schema(schema).parquet(f"{folder.rstrip('/')}/{name}.parquet")
    return df.select([F.col(f.name).cast(f.dataType) for f in schema.fields])


def read_catalog(spark: SparkSession, folder: str) -> DataFrame:
    return _read(spark, folder, "networks", schemas.CATALOG)


def read_listing(spark: SparkSession, folder: str) -> DataFrame:
    return _read(spark, folder, "input_files", schemas.LISTING)


def read_lines(spark: SparkSession, folder: str) -> DataFrame:
    return _read(spark, folder, "interactions", schemas.LINES)


def read_catalog_updates(spark: SparkSession, folder: str) -> DataFrame:
    return _read(spark, folder, "network_updates", schemas.CATALOG_UPDATES)


def read_inputs(spark: SparkSession, folder: str) -> Inputs:
    """Catalog, listing and lines of the input folder held as tables in ``folder``."""
    return Inputs(read_catalog(spark, folder), read_listing(spark, folder), read_lines(spark, folder))
