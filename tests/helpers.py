"""Building small input folders and comparing results as multisets."""

from __future__ import annotations

import datetime
import math
import os
from collections import Counter

from edgeweave import schemas

T0 = datetime.datetime(2026, 1, 5, 10, 0, 0)


def write_tables(spark, folder: str, networks, listing, lines, updates=()) -> str:
    """Write the four input tables of one made-up input folder as Parquet."""
    os.makedirs(folder, exist_ok=True)
    spark.createDataFrame(list(networks), schemas.CATALOG).coalesce(1).write.parquet(f"{folder}/networks.parquet")
    spark.createDataFrame(list(listing), schemas.LISTING).coalesce(1).write.parquet(f"{folder}/input_files.parquet")
    spark.createDataFrame(list(lines), schemas.LINES).coalesce(1).write.parquet(f"{folder}/interactions.parquet")
    spark.createDataFrame(list(updates), schemas.CATALOG_UPDATES).coalesce(1).write.parquet(f"{folder}/network_updates.parquet")
    return folder


def norm(v):
    if isinstance(v, datetime.datetime) and v.tzinfo is not None:
        return v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        if math.isinf(v):
            return v
        return float(f"{v:.9g}")
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, norm(x)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return norm(tuple(v))
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        return norm(v.item())
    return v


def bag(rows):
    return Counter(tuple(norm(x) for x in r) for r in rows)


HEADER = "Gene_A\tGene_B\tWeight"


def small_folder(spark, folder: str) -> str:
    """A made-up input folder exercising the job's rules.

    a.txt: valid, with a repeated line, a self-loop, a reversed pair, padded,
    exponent, NaN, empty and unreadable weights and a short line.
    b.txt: valid with a byte-order mark and lower-case header.
    c.txt: listed but absent. d.txt: holds an error page instead of a header.
    e.txt: header only. x.txt: stored but not in the catalog.
    """
    networks = [
        ("a.txt", 2, "Coexpression", "Net A", "SRC1", "0123"),
        ("c.txt", 3, "Physical interactions", "Net C", "SRC2", None),
        ("b.txt", 4, "Coexpression", "Net B", "SRC1", "77"),
        ("d.txt", 5, "Predicted", "Net D", "SRC3", "88"),
        ("e.txt", 6, "Predicted", "Net E", "SRC3", None),
    ]
    listing = [
        ("networks.txt.gz", T0, "File_Name\tNetwork_Group_Name"),
        ("a.txt.gz", T0 + datetime.timedelta(seconds=5), HEADER),
        ("b.txt.gz", T0 + datetime.timedelta(hours=3), "﻿" + HEADER.lower()),
        ("d.txt.gz", T0 + datetime.timedelta(seconds=15), "<html>"),
        ("e.txt.gz", T0 + datetime.timedelta(seconds=20), HEADER),
        ("x.txt.gz", T0 + datetime.timedelta(seconds=25), HEADER),
        ("a.txt.bz2", T0 + datetime.timedelta(seconds=30), HEADER),
        ("_SUCCESS", T0 + datetime.timedelta(seconds=35), None),
    ]
    lines = [
        ("a.txt.gz", "G1", "G2", "0.5"),
        ("a.txt.gz", "G1", "G2", "0.5"),
        ("a.txt.gz", "G2", "G1", " 0.25 "),
        ("a.txt.gz", "G3", "G3", "4.832E-2"),
        ("a.txt.gz", "G1", "G4", "NaN"),
        ("a.txt.gz", "G4", "G5", ""),
        ("a.txt.gz", "G5", "G6", "NA"),
        ("a.txt.gz", "G6", None, None),
        ("b.txt.gz", "G1", "G2", "1"),
        ("b.txt.gz", "G7", "G8", "-Infinity"),
        ("d.txt.gz", "<body>error</body>", None, None),
        ("x.txt.gz", "G1", "G9", "0.9"),
        ("a.txt.bz2", "G1", "G2", "0.5"),
    ]
    updates = [
        ("b.txt", "upsert", T0 + datetime.timedelta(days=1), T0 + datetime.timedelta(days=2), "Coexpression", "Net B v2", "SRC1", "77"),
        ("b.txt", "upsert", T0 + datetime.timedelta(hours=1), T0 + datetime.timedelta(days=3), "Coexpression", "Net B old", "SRC1", "77"),
        ("a.txt", "delete", T0 + datetime.timedelta(days=1), T0 + datetime.timedelta(days=1), None, None, None, None),
        ("n.txt", "upsert", T0 + datetime.timedelta(days=1), T0 + datetime.timedelta(days=1), "Predicted", "New", "SRC4", None),
    ]
    return write_tables(spark, folder, networks, listing, lines, updates)
