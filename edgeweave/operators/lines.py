"""Reading the edge lines of the selected files: tagging, judging, typing, enriching.

The lines table is the only input that grows with data volume. Everything
here reads it in one scan and joins it to the selected files, a table of at
most one row per catalog network, broadcast after a size check. The plan is
``Scan -> Filter -> BroadcastHashJoin -> Project`` with no shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edgeweave import schemas
from edgeweave.functions import rules
from edgeweave.operators.catalog import check_catalog, file_status, first_files
from edgeweave.session import bounded
from edgeweave.sources.tables import Inputs

# Selected paths up to this many are also pushed into the scan as a filter,
# so that files outside the selection are skipped at the source.
PUSHDOWN_PATH_LIMIT = 10_000


class MissingFileError(FileNotFoundError):
    """A file the catalog selects is not stored in the folder."""


@dataclass(frozen=True)
class Selection:
    """The catalog rows a run selects (with path, presence and header status)
    and an upper bound on their number, known from checking the catalog."""

    files: DataFrame
    rows: int


def selected_files(inputs: Inputs, suffix: str = ".gz", max_files: int = 0) -> Selection:
    """The catalog rows a run selects, with path, presence and header status.

    Checks the catalog first; its row count bounds every table derived from
    the selection, so they are broadcast without further counting.
    """
    rows = check_catalog(inputs.catalog)
    if max_files:
        rows = min(rows, max_files)
    files = file_status(first_files(inputs.catalog, max_files), inputs.listing, suffix, rows=rows)
    return Selection(files, rows)


def _restrict_scan(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Push the selected paths into the lines scan when there are few enough."""
    paths = [r.path for r in files.where("present").select("path").limit(PUSHDOWN_PATH_LIMIT + 1).collect()]
    if len(paths) > PUSHDOWN_PATH_LIMIT:
        return lines
    return lines.where(F.col("path").isin(paths))


def judged_lines(inputs: Inputs, selection: Selection) -> DataFrame:
    """Every line of a present selected file, with its verdict.

    Columns: path, file_name, gene_a, gene_b, weight (raw text), weight_value
    (double), status of the file, reason (null for a good line, else
    'bad_header', 'missing_cell' or 'bad_weight') and the provenance columns.
    """
    present = selection.files.where("present").select("path", "file_name", "line_no", "status", *schemas.PROVENANCE)
    lines = _restrict_scan(inputs.lines, present)
    joined = lines.join(bounded(present, rows=selection.rows), "path")
    reason = F.when(F.col("status") != F.lit("ok"), F.lit("bad_header")).otherwise(
        rules.line_problem("gene_a", "gene_b", "weight")
    )
    return joined.select(
        "path",
        "file_name",
        "line_no",
        "gene_a",
        "gene_b",
        "weight",
        rules.weight_value("weight").alias("weight_value"),
        "status",
        reason.alias("reason"),
        *schemas.PROVENANCE,
    )


def good_edges(judged: DataFrame) -> DataFrame:
    """The enriched output records: good lines with typed weight and provenance."""
    good = judged.where(F.col("reason").isNull())
    return good.select(
        "file_name", "gene_a", "gene_b", F.col("weight_value").alias("weight"), *schemas.PROVENANCE
    )


def quarantined(judged: DataFrame) -> DataFrame:
    """Lines the job cannot use, with raw cells and the reason."""
    bad = judged.where(F.col("reason").isNotNull())
    return bad.select("file_name", "gene_a", "gene_b", "weight", "reason")


def enriched_edges(inputs: Inputs, suffix: str = ".gz", max_files: int = 0) -> DataFrame:
    """The job's records: one per good line of a valid selected file."""
    return good_edges(judged_lines(inputs, selected_files(inputs, suffix, max_files)))


def missing_files(files: DataFrame) -> DataFrame:
    """Selected catalog rows whose file is not stored."""
    return files.where(~F.col("present")).select("file_name", "line_no", "path")


def tag_source(lines: DataFrame, suffix: str = ".gz") -> DataFrame:
    """Label each stored line with its network file name: the path minus the
    compression suffix, byte for byte. Lines of other paths are left out."""
    name = rules.strip_suffix("path", suffix)
    return lines.where(F.col("path").endswith(suffix)).select(
        name.alias("file_name"), "gene_a", "gene_b", "weight"
    )


def enrich(tagged_good: DataFrame, catalog: DataFrame) -> DataFrame:
    """Attach the catalog's provenance to good, typed edges by exact file_name.

    A many-to-one equi-join against the catalog, broadcast after a size check.
    """
    dims = catalog.select("file_name", *schemas.PROVENANCE)
    return tagged_good.join(bounded(dims), "file_name", "inner").select(*schemas.EDGE_COLUMNS)


def typed_lines(lines: DataFrame) -> DataFrame:
    """Lines with the weight typed and a flag for lines that cannot be used."""
    bad = rules.line_problem("gene_a", "gene_b", "weight").isNotNull()
    return lines.select("gene_a", "gene_b", rules.weight_value("weight").alias("weight"), bad.alias("bad"))


def file_lines(inputs: Inputs, file_name: str, suffix: str = ".gz") -> DataFrame:
    """All lines of one catalog file, after checking it is stored with a valid
    header; raises otherwise."""
    one = inputs.catalog.where(F.col("file_name") == F.lit(file_name))
    status = file_status(one, inputs.listing, suffix).select("path", "status").collect()
    if not status or status[0].status == "missing":
        raise MissingFileError(f"{file_name}{suffix} is not in the folder")
    if status[0].status != "ok":
        raise ValueError(f"{file_name}{suffix} does not start with the edge header ({status[0].status})")
    return inputs.lines.where(F.col("path") == F.lit(status[0].path))
