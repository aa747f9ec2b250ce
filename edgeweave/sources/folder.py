"""Reading a raw input folder: the catalog file, then only the edge-list files it selects.

A raw folder holds ``networks.txt<suffix>`` (the catalog, tab-separated with
a header) and one ``<file_name><suffix>`` per network, next to copies under
other suffixes and files the catalog does not name. :func:`read_folder` turns
it into the job's three inputs (catalog, listing, lines), the same tables
:mod:`edgeweave.sources.tables` reads, so every job and query runs on a raw
folder as well.

The catalog is read first. Its file names prune the scan while it is planned, so
that other files are listed but never opened: a trial run of ten networks costs ten
files, and a damaged file outside the selection does no harm. Each selected file
is read once, front to back by one task, which marks its first line as the header.
The marked lines are written once as Parquet to a stage folder, and the job then
reads that columnar copy: the compressed text is decompressed a single time,
however many jobs follow.

Spark skips files whose names start with ``_`` or ``.`` when it lists a
folder, so bookkeeping files such as ``_SUCCESS`` never appear in the listing.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from edgeweave import schemas
from edgeweave.functions.rules import strip_suffix
from edgeweave.operators.catalog import CATALOG_FILE, check_catalog, first_files
from edgeweave.session import bounded
from edgeweave.sources.tables import Inputs

# Header line the catalog file must carry: its five columns joined by tabs.
CATALOG_HEADER = "File_Name\tNetwork_Group_Name\tNetwork_Name\tSource\tPubmed_ID"

# Byte-order mark that may precede a file's first line.
BYTE_ORDER_MARK = "﻿"

MARKED = "path string, is_header boolean, value string"

# Lines are read as columns of a table with one column. This character would start a second one;
# a line that has it is taken from the column for malformed rows instead, which holds it whole.
NO_SEPARATOR = "\x01"


def stored_name(encoded) -> F.Column:
    """A file's stored name from Spark's URL-encoded ``_metadata.file_name``.

    Spark encodes spaces, ``%`` and brackets but leaves ``+`` alone, so ``+`` is
    escaped before decoding to keep it a plus sign.
    """
    return F.url_decode(F.replace(encoded, F.lit("+"), F.lit("%2B")))


def base_name(path) -> F.Column:
    """The last path segment of a plain (not encoded) file path."""
    return F.regexp_extract(path, r"[^/]*$", 0)


def _mark_first_lines(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Mark the first line of every file. A task reads its files whole, one after another."""
    seen: set[str] = set()
    for pdf in batches:
        first = ~pdf["path"].duplicated(keep="first") & ~pdf["path"].isin(seen)
        seen.update(pdf["path"].unique())
        yield pd.DataFrame({"path": pdf["path"], "is_header": first, "value": pdf["value"]})


def scan_lines(spark: SparkSession, raw_dir: str, names: list[str]) -> DataFrame:
    """Every line of the folder's files called ``names`` as (path, is_header, value).

    Other files are not opened; names without a file are passed over. A carriage
    return that ends a line is dropped, and so are lines without characters. Everything
    else stays as stored, a leading byte-order mark included: Spark's readers drop it
    from UTF-8 text, so the bytes are read as single-byte letters and put back.
    """
    reader = spark.read.schema("value string, whole string").option("columnNameOfCorruptRecord", "whole")
    reader = reader.options(multiLine=True, lineSep="\n", sep=NO_SEPARATOR, quote="", encoding="ISO-8859-1")
    line = F.encode(F.coalesce("whole", "value"), "ISO-8859-1").cast("string")
    text = reader.csv(raw_dir).select(stored_name(F.col("_metadata.file_name")).alias("path"), line.alias("value"))
    value = F.when(F.col("value").endswith("\r"), F.expr("left(value, length(value) - 1)")).otherwise(F.col("value"))
    text = text.where(F.col("path").isin(names)).withColumn("value", value)
    return text.where("value <> ''").mapInPandas(_mark_first_lines, MARKED)


def split_cells(value) -> list:
    """gene_a, gene_b and weight text from a tab-separated line, for the job.

    Missing cells and empty gene ids are null. Cells past the third stay in the
    weight text, so an over-long line is rejected for its weight.
    """
    cells = F.split(value, "\t", 3)
    return [
        F.nullif(F.get(cells, F.lit(0)), F.lit("")).alias("gene_a"),
        F.nullif(F.get(cells, F.lit(1)), F.lit("")).alias("gene_b"),
        F.get(cells, F.lit(2)).alias("weight"),
    ]


def raw_cells(value) -> list:
    """The number of a line's tab-separated cells, and the first three exactly as stored; a lacking one is null."""
    cells = F.split(value, "\t", -1)
    return [F.size(cells).alias("cells"), *[F.get(cells, F.lit(i)).alias(c) for i, c in enumerate(("gene_a", "gene_b", "weight"))]]


def list_files(spark: SparkSession, raw_dir: str) -> DataFrame:
    """(path, modified_at) of every visible file in the folder; contents are not read."""
    files = spark.read.format("binaryFile").load(raw_dir).select("path", "modificationTime")
    return files.select(base_name("path").alias("path"), F.col("modificationTime").alias("modified_at"))


def parse_catalog(spark: SparkSession, lines: DataFrame) -> DataFrame:
    """The catalog table from the marked lines of the catalog file.

    The header must equal the five declared columns (one leading byte-order
    mark allowed). ``line_no`` counts the header as line 1. The catalog is
    small and bounded by its checked row count, so numbering it in one
    ordered window is cheap.
    """
    header = lines.where("is_header").select("value").limit(2).collect()
    if len(header) != 1:
        raise ValueError(f"catalog file must have exactly one first line, found {len(header)}")
    text = header[0].value
    if text.startswith(BYTE_ORDER_MARK):
        text = text[1:]
    if text != CATALOG_HEADER:
        raise ValueError(f"catalog header {text!r} does not match {CATALOG_HEADER!r}")
    body = lines.where(~F.col("is_header")).withColumn("_order", F.monotonically_increasing_id())
    cells = F.split("value", "\t", -1)

    def cell(i: int) -> F.Column:
        c = cells.getItem(i)
        return F.when(F.size(cells) > i, F.when(c != F.lit(""), c))

    numbered = body.withColumn("line_no", (F.row_number().over(Window.orderBy("_order")) + 1).cast("long"))
    names = ["file_name", "network_group_name", "network_name", "source", "pubmed_id"]
    out = numbered.select(*[cell(i).alias(c) for i, c in enumerate(names)], "line_no")
    return out.select(*[f.name for f in schemas.CATALOG.fields])


@dataclass(frozen=True)
class Folder:
    """A raw folder after its selected files were read: the selected catalog rows, all files stored, and the marked lines."""

    catalog: DataFrame
    files: DataFrame
    marked: DataFrame
    rows: int


def scan_folder(spark: SparkSession, raw_dir: str, stage: str, suffix: str = ".gz", max_files: int = 0, check: bool = True) -> Folder:
    """Read the catalog, then the files of its first ``max_files`` rows (0: all), into ``stage``.

    ``stage`` must be a new folder on shared storage. A catalog whose file names
    are not a usable key is an error before any edge file is opened; without ``check``
    a file named twice is read once. Rows without a stored file count toward ``max_files``.
    """
    root, stage = raw_dir.rstrip("/"), stage.rstrip("/")
    lines = scan_lines(spark, root, [CATALOG_FILE + suffix])
    parse_catalog(spark, lines).coalesce(1).write.mode("errorifexists").parquet(f"{stage}/networks")
    catalog = spark.read.schema(schemas.CATALOG).parquet(f"{stage}/networks")
    rows = check_catalog(catalog) if check else catalog.count()
    selected = first_files(catalog, max_files)
    # One name per network; the scan's planning needs them.
    names = [r.file_name + suffix for r in selected.where("file_name is not null").select("file_name").distinct().collect()]
    scan_lines(spark, root, names).write.mode("errorifexists").parquet(f"{stage}/lines")
    return Folder(selected, list_files(spark, root), spark.read.schema(MARKED).parquet(f"{stage}/lines"), rows)


def folder_cells(folder: Folder, suffix: str = ".gz") -> DataFrame:
    """Each line read, as stored: file_name, whether it is the file's header, its number of cells and the first three."""
    return folder.marked.select(strip_suffix("path", suffix).alias("file_name"), F.col("is_header").alias("header"), *raw_cells("value"))


def read_folder(spark: SparkSession, raw_dir: str, stage: str, suffix: str = ".gz", max_files: int = 0) -> Inputs:
    """The job's inputs from a raw folder, through a Parquet copy in ``stage`` (see :func:`scan_folder`).

    The catalog holds the selected rows only, so a job over all of them is the
    trial run. The listing has every visible file; ``header_line`` is null for files not read.
    """
    folder = scan_folder(spark, raw_dir, stage, suffix, max_files)
    lines = folder.marked.where(~F.col("is_header")).select("path", *split_cells("value"))
    headers = folder.marked.where("is_header").select("path", F.col("value").alias("header_line"))
    # At most one header per selected catalog row.
    listing = folder.files.join(bounded(headers, rows=folder.rows), "path", "left")
    return Inputs(folder.catalog, listing.select(*[f.name for f in schemas.LISTING.fields]), lines)


def stage_folder(spark: SparkSession, raw_dir: str, stage: str, suffix: str = ".gz", max_files: int = 0) -> str:
    """Stage a raw folder as the three input tables in ``stage``.

    Writes ``networks.parquet``, ``input_files.parquet`` and
    ``interactions.parquet`` there, the layout
    :func:`edgeweave.sources.tables.read_inputs` reads, and returns ``stage``.
    """
    stage = stage.rstrip("/")
    inputs = read_folder(spark, raw_dir, f"{stage}/_scan", suffix, max_files)
    inputs.catalog.coalesce(1).write.parquet(f"{stage}/networks.parquet")
    inputs.listing.coalesce(1).write.parquet(f"{stage}/input_files.parquet")
    inputs.lines.write.parquet(f"{stage}/interactions.parquet")
    return stage
