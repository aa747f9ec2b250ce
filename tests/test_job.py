"""The whole job on a small made-up input folder with odd files and lines."""

import glob
import math
import os

import pytest
from pyspark.sql import functions as F
from edgeweave.operators.catalog import merge_catalog, catalog_changes
from edgeweave.plans import incremental as inc
from edgeweave.sources.tables import Inputs, read_catalog_updates, read_inputs
from tests.helpers import HEADER, T0, bag, small_folder

PROV_A = ("Coexpression", "Net A", "SRC1", "0123")
PROV_B = ("Coexpression", "Net B", "SRC1", "77")
NAN = float("nan")

GOOD_A = [
    ("a.txt", "G1", "G2", 0.5, *PROV_A),
    ("a.txt", "G1", "G2", 0.5, *PROV_A),
    ("a.txt", "G2", "G1", 0.25, *PROV_A),
    ("a.txt", "G3", "G3", 0.04832, *PROV_A),
    ("a.txt", "G1", "G4", NAN, *PROV_A),
    ("a.txt", "G4", "G5", None, *PROV_A),
]
GOOD_B = [
    ("b.txt", "G1", "G2", 1.0, *PROV_B),
    ("b.txt", "G7", "G8", -math.inf, *PROV_B),
]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    return small_folder(spark, str(tmp_path_factory.mktemp("inputs") / "tables"))


def audited(spark, result):
    return {(r.file_name, r.rows_in, r.rows_out) for r in spark.read.parquet(result.audit).where("status = 'ok'").collect()}


def test_catalog_merge_newest_change_wins(spark, folder):
    inputs = read_inputs(spark, folder)
    merged = merge_catalog(inputs.catalog, read_catalog_updates(spark, folder))
    rows = {r.file_name: r for r in merged.collect()}
    assert "a.txt" not in rows
    assert rows["b.txt"].network_name == "Net B v2"
    assert rows["n.txt"].line_no is None and rows["n.txt"].network_name == "New"
    changes = {r.file_name: (r.change, list(r.changed_columns)) for r in catalog_changes(inputs.catalog, merged).collect()}
    assert changes == {"a.txt": ("deleted", []), "b.txt": ("changed", ["network_name"]), "n.txt": ("added", [])}


def test_merge_ignores_receipt_order(spark, folder):
    inputs = read_inputs(spark, folder)
    updates = read_catalog_updates(spark, folder)
    forward = merge_catalog(inputs.catalog, updates).collect()
    backward = merge_catalog(inputs.catalog, updates.orderBy(F.col("received_at").desc())).collect()
    assert bag(forward) == bag(backward)


def test_resume_adds_exactly_the_rest(spark, folder, scratch):
    inputs = read_inputs(spark, folder)
    out = f"{scratch}/resumable"
    first = inc.run_batch(spark, inputs, out, inc.first_files_selector(2))
    second = inc.run_batch(spark, inputs, out)
    third = inc.run_batch(spark, inputs, out, cutoff=T0)
    assert first.batch and second.batch and third.batch is None
    assert bag(inc.read_batch(spark, out, first.batch).collect()) == bag(GOOD_A)
    assert bag(inc.read_batch(spark, out, second.batch).collect()) == bag(GOOD_B)
    assert bag(inc.read_committed(spark, out).collect()) == bag(GOOD_A + GOOD_B)
    assert [r.cutoff for r in inc.read_ledger(spark, out).where("batch is null").collect()] == [T0]


def test_uncommitted_batch_is_not_read(spark, folder, scratch):
    inputs = read_inputs(spark, folder)
    out = f"{scratch}/resumable"
    inc.run_batch(spark, inputs, out, inc.first_files_selector(2))
    # A batch folder without ledger rows, as a run stopped before committing leaves it.
    stray = spark.createDataFrame(GOOD_B, "file_name string, gene_a string, gene_b string, weight double, network_group_name string, network_name string, source string, pubmed_id string")
    stray.write.json(os.path.join(out, "batch=stray"))
    assert bag(inc.read_committed(spark, out).collect()) == bag(GOOD_A)


def test_weight_ending_in_a_line_break_is_quarantined(spark, scratch):
    from edgeweave.functions import rules

    cells = ["1.5\r", "2\u0085", "3 ", "NaN\n", " 4 ", "1e3"]
    rows = spark.createDataFrame([(c,) for c in cells], "w string")
    found = rows.select(rules.weight_is_unreadable("w"), rules.weight_value("w")).collect()
    assert [r[0] for r in found] == [True, True, True, True, False, False]
    assert [r[1] for r in found[4:]] == [4.0, 1000.0]


def test_missing_file_is_read_once_it_has_landed(spark, scratch):
    from edgeweave.plans.incremental import read_committed, run_batch

    folder = small_folder(spark, scratch + "/in")
    inputs = read_inputs(spark, folder)
    out = scratch + "/out"
    run_batch(spark, inputs, out)
    listing = inputs.listing.unionByName(spark.createDataFrame([("c.txt.gz", T0, HEADER)], inputs.listing.schema))
    lines = inputs.lines.unionByName(spark.createDataFrame([("c.txt.gz", "G1", "G3", "0.1")], inputs.lines.schema))
    later = run_batch(spark, Inputs(inputs.catalog, listing, lines), out)
    assert later.batch is not None
    assert read_committed(spark, out).where("file_name = 'c.txt'").count() == 1
    assert spark.read.parquet(out + "_quarantine").count() > 0
    assert [r.file_name for r in spark.read.parquet(out + "_missing").select("file_name").distinct().collect()] == ["c.txt"]


def test_stage_keeps_empty_and_null_groups_apart(spark, scratch):
    from edgeweave import schemas
    from edgeweave.sinks.jsonl import read_stage, write_stage

    rows = [("f", "a", "b", 1.0, group, "n", "s", "p") for group in ("", None, "x y")]
    write_stage(spark.createDataFrame(rows, schemas.EDGE_RECORD), scratch + "/stage")
    assert {r.network_group_name for r in read_stage(spark, scratch + "/stage").collect()} == {"", None, "x y"}
    assert read_stage(spark, scratch + "/stage", group="").count() == 1


def test_streams_read_tables_stored_as_folders(spark, folder):
    from edgeweave.queries import streams

    assert os.path.isdir(f"{folder}/interactions.parquet")
    assert bag(streams.stream_ingest_edges(spark, folder).collect()) == bag(GOOD_A + GOOD_B)
    assert sum(r.files for r in streams.stream_arrival_windows(spark, folder).collect()) == 8
    assert {r.file_name for r in streams.stream_catalog_updates(spark, folder).collect()} == {"b.txt", "c.txt", "d.txt", "e.txt", "n.txt"}
