"""Catalog operators: checking it, ordering it, selecting files, merging changes.

The catalog is small (one row per network), but nothing here assumes it fits
on the driver: every operator is a DataFrame plan, and only the check for a
usable key returns a handful of problem rows to raise an error.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edgeweave import schemas
from edgeweave.functions import rules
from edgeweave.operators.ordering import positions
from edgeweave.session import BROADCAST_ROW_LIMIT, bounded

CATALOG_FILE = "networks.txt"

# Suffixes under which a network file may also be stored besides the chosen one.
OTHER_SUFFIXES = ("", ".gz", ".bz2")


class CatalogError(ValueError):
    """The catalog cannot serve as the job's manifest."""


def catalog_problems(catalog: DataFrame) -> DataFrame:
    """One row per (catalog row, problem) for file names that cannot serve as a
    unique join key or file name: empty, slash, hidden or repeated."""
    name = F.col("file_name")
    repeats = catalog.where(name.isNotNull()).groupBy("file_name").agg(F.count(F.lit(1)).alias("_copies"))
    flagged = catalog.join(repeats, "file_name", "left").select(
        "file_name",
        "line_no",
        F.array(
            F.when(name.isNull() | (F.length(name) == 0), F.lit("empty")),
            F.when(name.contains("/"), F.lit("slash")),
            F.when(name.startswith("_") | name.startswith("."), F.lit("hidden")),
            F.when(F.col("_copies") > 1, F.lit("repeated")),
        ).alias("_problems"),
    )
    return flagged.select("file_name", "line_no", F.explode("_problems").alias("problem")).where(
        F.col("problem").isNotNull()
    )


def check_catalog(catalog: DataFrame) -> int:
    """Raise if any catalog file name is unusable; return the catalog's row count.

    One aggregation over the catalog decides; the problem rows are only
    listed when there is something to report.
    """
    name = F.col("file_name")
    unusable = name.isNull() | (F.length(name) == 0) | name.contains("/") | name.startswith("_") | name.startswith(".")
    summary = catalog.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct(name).alias("names"),
        F.count(F.when(unusable, 1)).alias("unusable"),
        F.count(name).alias("named"),
    ).collect()[0]
    if summary.unusable or summary.names != summary.named:
        bad = catalog_problems(catalog).limit(5).collect()
        shown = ", ".join(f"line {r.line_no}: {r.problem} {r.file_name!r}" for r in bad)
        raise CatalogError(f"catalog file names are not a usable key ({shown})")
    return summary.rows


def manifest_positions(catalog: DataFrame) -> DataFrame:
    """file_name with its 1-based position in catalog line order."""
    ranked = positions(catalog.select("file_name", "line_no"), None, ["line_no"], name="_pos")
    return ranked.select("file_name", (F.col("_pos") + 1).cast("bigint").alias("position"))


def first_files(catalog: DataFrame, max_files: int) -> DataFrame:
    """The catalog rows of the first ``max_files`` lines; 0 selects all.

    Counts catalog rows, not edges, so empty, missing or invalid files still
    use up their place. Runs as a distributed top-k on line_no.
    """
    if max_files is None or max_files == 0:
        return catalog
    if max_files < 0:
        raise ValueError(f"max_files must be 0 (all) or positive, not {max_files}")
    return catalog.orderBy(F.col("line_no").asc_nulls_last()).limit(int(max_files))


def file_status(selected: DataFrame, listing: DataFrame, suffix: str = ".gz", rows: int | None = None) -> DataFrame:
    """Each selected catalog row with its stored path, presence and header status.

    Adds path (file_name + suffix), present, header_line, modified_at and
    status ('missing', 'no_header', 'bad_header' or 'ok'). ``rows`` bounds the
    number of selected rows when it is known. The listing is streamed past
    the (broadcast) selection, and the few matching listing rows are joined
    back, so neither side needs a separate size check when ``rows`` is given.
    """
    with_path = selected.withColumn("path", F.concat(F.col("file_name"), F.lit(suffix)))
    n = rows if rows is not None else with_path.limit(BROADCAST_ROW_LIMIT + 1).count()
    keys = with_path.select(F.col("path").alias("_stored"))
    stored = listing.select(F.col("path").alias("_stored"), "header_line", "modified_at").join(
        bounded(keys, rows=n), "_stored"
    ).withColumn("present", F.lit(True))
    joined = with_path.join(bounded(stored, rows=n), with_path["path"] == stored["_stored"], "left").drop("_stored")
    present = F.coalesce(F.col("present"), F.lit(False))
    return joined.withColumn("present", present).withColumn("status", rules.header_status("header_line", present))


def folder_reconciliation(catalog: DataFrame, listing: DataFrame, suffix: str = ".gz") -> DataFrame:
    """Match every stored file and every catalog row: listed, missing, the
    catalog file, copies under other suffixes, bookkeeping and unlisted files."""
    names = catalog.select("file_name").where(F.col("file_name").isNotNull()).distinct()
    by_listed = names.select(F.concat("file_name", F.lit(suffix)).alias("_key"), F.col("file_name").alias("_listed"))
    others = [s for s in OTHER_SUFFIXES if s != suffix]
    by_other = names.select(F.explode(F.array(*[F.concat("file_name", F.lit(s)) for s in others])).alias("_key"), F.col("file_name").alias("_other"))
    by_other = by_other.groupBy("_key").agg(F.min("_other").alias("_other"))
    paths = listing.select("path")
    p = F.col("path")
    matched = paths.join(bounded(by_listed), p == F.col("_key"), "left").drop("_key")
    matched = matched.join(bounded(by_other), p == F.col("_key"), "left").drop("_key")
    hidden = p.startswith("_") | p.startswith(".")
    status = (
        F.when(hidden, F.lit("hidden"))
        .when(F.col("_listed").isNotNull(), F.lit("listed"))
        .when(p == F.lit(CATALOG_FILE + suffix), F.lit("catalog"))
        .when(F.col("_other").isNotNull(), F.lit("other_suffix"))
        .otherwise(F.lit("unlisted"))
    )
    file_name = F.when(status.isin("listed", "other_suffix"), F.coalesce("_listed", "_other"))
    stored = matched.select("path", file_name.alias("file_name"), status.alias("status"))
    present_paths = paths.select(F.col("path").alias("_key"))
    missing = (
        names.withColumn("path", F.concat("file_name", F.lit(suffix)))
        .join(bounded(present_paths), F.col("path") == F.col("_key"), "left_anti")
        .select("path", "file_name", F.lit("missing").alias("status"))
    )
    return stored.unionByName(missing)


def _winning_events(updates: DataFrame) -> DataFrame:
    """The deciding event per file_name: latest updated_at, then latest
    received_at, then a delete over an upsert, then the greatest network_name.

    Runs as one aggregation with partial (map-side) combining, so a network
    with very many events never gathers them in one place.
    """
    events = updates.dropDuplicates()
    order = F.struct(
        F.col("updated_at").alias("u"),
        F.col("received_at").alias("r"),
        (F.col("action") == F.lit("delete")).alias("d"),
        F.col("network_name").alias("n"),
    )
    payload = F.struct(*[F.col(c) for c in ["action", "updated_at"] + schemas.PROVENANCE])
    return events.groupBy("file_name").agg(F.max_by(payload, order).alias("_win")).select("file_name", "_win.*")


def merge_catalog(catalog: DataFrame, updates: DataFrame) -> DataFrame:
    """The catalog after change events: upserts set a network's attributes
    (adding it if new), deletes drop it, the newest change per network wins.

    Keeps line_no from the catalog (null for added networks) and adds the
    winning event's updated_at (null for networks without events).
    """
    win = _winning_events(updates)
    c = catalog.alias("c")
    w = win.alias("w")
    joined = c.join(w, F.col("c.file_name") == F.col("w.file_name"), "full_outer")
    has_event = F.col("w.file_name").isNotNull()
    merged = joined.select(
        F.coalesce(F.col("c.file_name"), F.col("w.file_name")).alias("file_name"),
        F.col("c.line_no").alias("line_no"),
        *[F.when(has_event, F.col(f"w.{p}")).otherwise(F.col(f"c.{p}")).alias(p) for p in schemas.PROVENANCE],
        F.col("w.updated_at").alias("updated_at"),
        F.col("w.action").alias("_action"),
    )
    return merged.where(F.col("_action").isNull() | (F.col("_action") != F.lit("delete"))).drop("_action")


def catalog_changes(catalog: DataFrame, merged: DataFrame) -> DataFrame:
    """Networks added, deleted or changed by the merge, with the changed columns."""
    c = catalog.alias("c")
    m = merged.alias("m")
    joined = c.join(m, F.col("c.file_name") == F.col("m.file_name"), "full_outer")
    in_c = F.col("c.file_name").isNotNull()
    in_m = F.col("m.file_name").isNotNull()
    differing = F.filter(
        F.array(*[F.when(~F.col(f"c.{p}").eqNullSafe(F.col(f"m.{p}")), F.lit(p)) for p in sorted(schemas.PROVENANCE)]),
        lambda x: x.isNotNull(),
    )
    change = F.when(~in_c, F.lit("added")).when(~in_m, F.lit("deleted")).when(F.size(differing) > 0, F.lit("changed"))
    out = joined.select(
        F.coalesce(F.col("c.file_name"), F.col("m.file_name")).alias("file_name"),
        change.alias("change"),
        F.when(in_c & in_m, differing).otherwise(F.array().cast("array<string>")).alias("changed_columns"),
    )
    return out.where(F.col("change").isNotNull())
