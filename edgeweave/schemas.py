"""Declared schemas of the job's inputs and outputs.

The job never infers a schema: every read, including reading its own output
back, passes one of these.
"""

from pyspark.sql.types import (
    ArrayType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# Network catalog: one row per catalog line, line_no counts the header as line 1.
CATALOG = StructType(
    [
        StructField("file_name", StringType()),
        StructField("line_no", LongType()),
        StructField("network_group_name", StringType()),
        StructField("network_name", StringType()),
        StructField("source", StringType()),
        StructField("pubmed_id", StringType()),
    ]
)

# Provenance columns a catalog row attaches to each of its edges, in output order.
PROVENANCE = ["network_group_name", "network_name", "source", "pubmed_id"]

# Folder listing: one row per stored file.
LISTING = StructType(
    [
        StructField("path", StringType()),
        StructField("modified_at", TimestampType()),
        StructField("header_line", StringType()),
    ]
)

# Raw edge-list lines, header excluded; cells are text exactly as read.
LINES = StructType(
    [
        StructField("path", StringType()),
        StructField("gene_a", StringType()),
        StructField("gene_b", StringType()),
        StructField("weight", StringType()),
    ]
)

# Catalog change events.
CATALOG_UPDATES = StructType(
    [
        StructField("file_name", StringType()),
        StructField("action", StringType()),
        StructField("updated_at", TimestampType()),
        StructField("received_at", TimestampType()),
        StructField("network_group_name", StringType()),
        StructField("network_name", StringType()),
        StructField("source", StringType()),
        StructField("pubmed_id", StringType()),
    ]
)

# Flat output record: one enriched edge.
EDGE_RECORD = StructType(
    [
        StructField("file_name", StringType()),
        StructField("gene_a", StringType()),
        StructField("gene_b", StringType()),
        StructField("weight", DoubleType()),
        StructField("network_group_name", StringType()),
        StructField("network_name", StringType()),
        StructField("source", StringType()),
        StructField("pubmed_id", StringType()),
    ]
)

EDGE_COLUMNS = [f.name for f in EDGE_RECORD.fields]

# An edge as held inside a per-gene document; the document key is gene_a.
DOCUMENT_EDGE = StructType(
    [
        StructField("gene_b", StringType()),
        StructField("file_name", StringType()),
        StructField("weight", DoubleType()),
        StructField("network_group_name", StringType()),
        StructField("network_name", StringType()),
        StructField("source", StringType()),
        StructField("pubmed_id", StringType()),
    ]
)

DOCUMENT_EDGE_COLUMNS = [f.name for f in DOCUMENT_EDGE.fields]

DOCUMENT_RECORD = StructType(
    [
        StructField("gene_a", StringType()),
        StructField("edges", ArrayType(DOCUMENT_EDGE)),
    ]
)

# Lines the job cannot use, with the reason.
QUARANTINE_RECORD = StructType(
    [
        StructField("file_name", StringType()),
        StructField("gene_a", StringType()),
        StructField("gene_b", StringType()),
        StructField("weight", StringType()),
        StructField("reason", StringType()),
    ]
)
