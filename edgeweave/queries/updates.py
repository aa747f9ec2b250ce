"""Named queries for catalog changes, later runs, estimates and samples."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edgeweave import schemas
from edgeweave.operators import catalog as cat
from edgeweave.operators import sketches
from edgeweave.operators.lines import enriched_edges
from edgeweave.plans import incremental as inc
from edgeweave.plans import versions
from edgeweave.queries.common import JUDGED_LINES_SQL, SUFFIX, inputs_of, records_of
from edgeweave.session import new_run_dir
from edgeweave.sources.tables import Inputs, read_catalog, read_catalog_updates

MERGED_COLUMNS = ["file_name", "line_no", *schemas.PROVENANCE, "updated_at"]


def refresh_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """The catalog merged with its change events, written as a table keyed by
    file_name and read back."""
    merged = cat.merge_catalog(read_catalog(spark, folder), read_catalog_updates(spark, folder))
    out = new_run_dir(spark, "catalog")
    merged.select(*MERGED_COLUMNS).repartition(8, "file_name").write.parquet(out)
    return spark.read.parquet(out).select(*MERGED_COLUMNS)


def catalog_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Networks the change events add, delete or change, with changed columns."""
    catalog = read_catalog(spark, folder)
    return cat.catalog_changes(catalog, cat.merge_catalog(catalog, read_catalog_updates(spark, folder)))


def refresh_enriched_output(spark: SparkSession, folder: str) -> DataFrame:
    """The job's output after catalog changes: only the networks that they
    change are written anew, deleted ones go."""
    inputs = inputs_of(spark, folder)
    out = new_run_dir(spark, "refreshed")
    versions.update(spark, inputs, out, SUFFIX)
    versions.refresh(spark, out, inputs.catalog, cat.merge_catalog(inputs.catalog, read_catalog_updates(spark, folder)))
    return versions.read_current(spark, out)


def run_reports(spark: SparkSession, folder: str) -> DataFrame:
    """What two runs did with each file they handled. The first sees the files
    stored up to one hour after the catalog file landed, the second all."""
    inputs = inputs_of(spark, folder)
    cutoff = catalog_landed_at(spark, folder) + timedelta(hours=1)
    out = new_run_dir(spark, "reported")
    early = inputs.listing.where(F.col("modified_at") <= F.lit(cutoff))
    versions.update(spark, Inputs(inputs.catalog, early, inputs.lines), out, SUFFIX, cutoff)
    versions.update(spark, inputs, out, SUFFIX, inputs.listing.agg(F.max("modified_at")).first()[0])
    return versions.reports(spark, out)


def resume_integration(spark: SparkSession, folder: str) -> DataFrame:
    """A run over all files after one that committed the first half of the
    catalog; returns the records the second run adds."""
    inputs = inputs_of(spark, folder)
    half = inputs.catalog.count() // 2
    out = new_run_dir(spark, "resumable")
    if half:
        inc.run_batch(spark, inputs, out, inc.first_files_selector(half), SUFFIX)
    resumed = inc.run_batch(spark, inputs, out, None, SUFFIX)
    if resumed.batch is None:
        return spark.createDataFrame([], schemas.EDGE_RECORD)
    return inc.read_batch(spark, out, resumed.batch)


def catalog_landed_at(spark: SparkSession, folder: str):
    """When the catalog file was stored, according to the folder listing."""
    rows = (
        inputs_of(spark, folder).listing.where(F.col("path") == F.lit(cat.CATALOG_FILE + SUFFIX))
        .select("modified_at").limit(1).collect()
    )
    if not rows:
        raise ValueError("the folder listing holds no catalog file")
    return rows[0].modified_at


def incremental_by_arrival(spark: SparkSession, folder: str) -> DataFrame:
    """A later run over files stored after the first run's cut-off: one hour
    after the catalog file itself landed."""
    inputs = inputs_of(spark, folder)
    cutoff = catalog_landed_at(spark, folder) + timedelta(hours=1)
    latest = inputs.listing.agg(F.max("modified_at")).first()[0]
    out = new_run_dir(spark, "arrivals")
    earlier = inc.run_batch(spark, inputs, out, lambda f: f.where(~(F.col("present") & (F.col("modified_at") > F.lit(cutoff)))), SUFFIX, cutoff)
    later = inc.run_batch(spark, inputs, out, inc.arrived_after_selector(cutoff), SUFFIX, latest)
    if later.batch is None:
        return spark.createDataFrame([], schemas.EDGE_RECORD)
    return inc.read_batch(spark, out, later.batch)


def approx_distinct_genes(spark: SparkSession, folder: str) -> DataFrame:
    return sketches.approx_distinct_genes(records_of(spark, folder))


def approx_weight_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return sketches.approx_weight_quantiles(records_of(spark, folder))


def approx_pair_count(spark: SparkSession, folder: str) -> DataFrame:
    return sketches.approx_pair_count(records_of(spark, folder))


def edge_sample(spark: SparkSession, folder: str) -> DataFrame:
    """One in a hundred of the job's records. Lines are drawn before they are judged, so the rest is never looked at."""
    inputs = inputs_of(spark, folder)
    return enriched_edges(Inputs(inputs.catalog, inputs.listing, sketches.sample_lines(inputs.lines)), SUFFIX)


_EVENTS = """WITH ev AS (SELECT DISTINCT * FROM network_updates),
win AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY file_name
      ORDER BY updated_at DESC, received_at DESC, (action = 'delete') DESC, network_name DESC NULLS LAST) AS r
    FROM ev) WHERE r = 1
),
merged AS (
  SELECT coalesce(n.file_name, w.file_name) AS file_name, n.line_no,
    CASE WHEN w.file_name IS NOT NULL THEN w.network_group_name ELSE n.network_group_name END AS network_group_name,
    CASE WHEN w.file_name IS NOT NULL THEN w.network_name ELSE n.network_name END AS network_name,
    CASE WHEN w.file_name IS NOT NULL THEN w.source ELSE n.source END AS source,
    CASE WHEN w.file_name IS NOT NULL THEN w.pubmed_id ELSE n.pubmed_id END AS pubmed_id,
    w.updated_at
  FROM networks n FULL OUTER JOIN win w ON n.file_name = w.file_name
  WHERE w.action IS NULL OR w.action <> 'delete'
)"""

REFRESH_CATALOG_SQL = _EVENTS + "\nSELECT * FROM merged"

CATALOG_CHANGES_SQL = _EVENTS + """
SELECT coalesce(n.file_name, m.file_name) AS file_name,
  CASE WHEN n.file_name IS NULL THEN 'added' WHEN m.file_name IS NULL THEN 'deleted' ELSE 'changed' END AS change,
  CASE WHEN n.file_name IS NULL OR m.file_name IS NULL THEN []::VARCHAR[] ELSE list_filter([
    CASE WHEN n.network_group_name IS DISTINCT FROM m.network_group_name THEN 'network_group_name' END,
    CASE WHEN n.network_name IS DISTINCT FROM m.network_name THEN 'network_name' END,
    CASE WHEN n.pubmed_id IS DISTINCT FROM m.pubmed_id THEN 'pubmed_id' END,
    CASE WHEN n.source IS DISTINCT FROM m.source THEN 'source' END], lambda x: x IS NOT NULL) END AS changed_columns
FROM networks n FULL OUTER JOIN merged m ON n.file_name = m.file_name
WHERE n.file_name IS NULL OR m.file_name IS NULL
  OR n.network_group_name IS DISTINCT FROM m.network_group_name OR n.network_name IS DISTINCT FROM m.network_name
  OR n.source IS DISTINCT FROM m.source OR n.pubmed_id IS DISTINCT FROM m.pubmed_id"""

REFRESH_ENRICHED_OUTPUT_SQL = JUDGED_LINES_SQL.replace("WITH\n", "WITH " + _EVENTS[5:] + ",\n", 1) + """SELECT r.file_name, r.gene_a, r.gene_b, r.weight,
  m.network_group_name, m.network_name, m.source, m.pubmed_id
FROM records r JOIN merged m ON r.file_name = m.file_name"""

RESUME_INTEGRATION_SQL = JUDGED_LINES_SQL + """SELECT * FROM records
WHERE file_name NOT IN (SELECT file_name FROM networks ORDER BY line_no LIMIT (SELECT count(*) // 2 FROM networks))"""

INCREMENTAL_BY_ARRIVAL_SQL = JUDGED_LINES_SQL + """SELECT r.* FROM records r JOIN files f USING (file_name)
WHERE f.modified_at > (SELECT modified_at + INTERVAL 1 HOUR FROM input_files WHERE path = 'networks.txt.gz')"""

RUN_REPORTS_SQL = JUDGED_LINES_SQL + """, cut AS (SELECT modified_at + INTERVAL 1 HOUR AS t FROM input_files WHERE path = 'networks.txt.gz'),
counts AS (
  SELECT file_name, count(*) FILTER (WHERE reason IS NULL) AS written, count(*) FILTER (WHERE reason IS NOT NULL) AS quarantined
  FROM judged GROUP BY file_name
), handled AS (
  SELECT f.*, f.present AND f.modified_at <= (SELECT t FROM cut) AS early FROM files f
)
SELECT CAST(1 AS INT) AS run, file_name, CASE WHEN NOT early THEN 'missing' WHEN status = 'ok' THEN 'ok' ELSE 'bad_header' END AS status,
  CASE WHEN early THEN coalesce(written, 0) ELSE 0 END AS written, CASE WHEN early THEN coalesce(quarantined, 0) ELSE 0 END AS quarantined
FROM handled LEFT JOIN counts USING (file_name)
UNION ALL
SELECT 2, file_name, CASE WHEN NOT present THEN 'missing' WHEN status = 'ok' THEN 'ok' ELSE 'bad_header' END,
  coalesce(written, 0), coalesce(quarantined, 0)
FROM handled LEFT JOIN counts USING (file_name) WHERE NOT early"""
