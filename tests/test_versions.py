"""An output whose networks are replaced one by one, on the small made-up input folder."""

import datetime
import os

import pytest
from pyspark.sql import functions as F

from edgeweave import schemas
from edgeweave.operators.catalog import merge_catalog
from edgeweave.operators.lines import enriched_edges
from edgeweave.plans import versions
from edgeweave.sources.tables import Inputs, read_catalog_updates, read_inputs
from tests.helpers import HEADER, T0, bag, small_folder

LATER = T0 + datetime.timedelta(days=9)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    return small_folder(spark, str(tmp_path_factory.mktemp("in")))


def stored_files(output):
    """Every data file below the output with its time."""
    found = [os.path.join(d, f) for d, _, names in os.walk(output) for f in names if f.endswith(".json.gz")]
    return {f: os.stat(f).st_mtime_ns for f in found}


def refetched(spark, inputs, path, lines, header=HEADER):
    """The folder after one file was stored again with other lines."""
    listing = inputs.listing.where(F.col("path") != path).unionByName(spark.createDataFrame([(path, LATER, header)], schemas.LISTING))
    return Inputs(inputs.catalog, listing, inputs.lines.where(F.col("path") != path).unionByName(spark.createDataFrame(lines, schemas.LINES)))


def records(spark, output):
    return bag(versions.read_current(spark, output).collect())


def test_only_files_stored_again_are_replaced(spark, folder, scratch):
    inputs, out = read_inputs(spark, folder), f"{scratch}/out"
    first = versions.update(spark, inputs, out)
    assert (first.number, first.files) == (1, 4)
    assert records(spark, out) == bag(enriched_edges(inputs).collect())
    before = stored_files(out)
    newer = refetched(spark, inputs, "b.txt.gz", [("b.txt.gz", "G1", "G2", "0.75")])
    second = versions.update(spark, newer, out)
    assert (second.number, second.files) == (2, 1)
    assert records(spark, out) == bag(enriched_edges(newer).collect())
    after = stored_files(out)
    assert before.items() <= after.items()
    assert {f.split("network=")[1].split("/")[0] for f in after.keys() - before.keys()} == {"b.txt"}
    assert [tuple(r) for r in versions.superseded(spark, out).collect() if r.file_name == "b.txt"] == [("b.txt", first.version)]
    third = versions.update(spark, newer, out)
    assert third.files == 0 and stored_files(out) == after
    assert records(spark, out) == bag(enriched_edges(newer).collect())


@pytest.mark.parametrize("lines,header", [([], HEADER), ([("a.txt.gz", "G1", "G2", "bad")], HEADER), ([("a.txt.gz", "<p>", None, None)], "<html>")])
def test_network_without_good_lines_loses_its_records(spark, folder, scratch, lines, header):
    inputs, out = read_inputs(spark, folder), f"{scratch}/out"
    versions.update(spark, inputs, out)
    versions.update(spark, refetched(spark, inputs, "a.txt.gz", lines, header), out)
    assert {r.file_name for r in versions.read_current(spark, out).collect()} == {"b.txt"}


def test_stopped_run_is_not_read_and_done_again(spark, folder, scratch, monkeypatch):
    inputs, out = read_inputs(spark, folder), f"{scratch}/out"

    def stop(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as patched:
        patched.setattr(versions, "_commit", stop)
        with pytest.raises(KeyboardInterrupt):
            versions.update(spark, inputs, out)
    assert stored_files(out) and not records(spark, out)
    assert versions.update(spark, inputs, out).number == 1
    assert records(spark, out) == bag(enriched_edges(inputs).collect())


def test_refresh_touches_changed_networks_only(spark, folder, scratch):
    inputs, out = read_inputs(spark, folder), f"{scratch}/out"
    versions.update(spark, inputs, out)
    before = stored_files(out)
    updates = read_catalog_updates(spark, folder).where("action <> 'delete'")
    merged = merge_catalog(inputs.catalog, updates)
    run = versions.refresh(spark, out, inputs.catalog, merged)
    assert run.files == 1
    new = stored_files(out).keys() - before.keys()
    assert before.items() <= stored_files(out).items() and all("network=b.txt/" in f for f in new)
    renamed = Inputs(merged.select(schemas.CATALOG.fieldNames()), inputs.listing, inputs.lines)
    assert records(spark, out) == bag(enriched_edges(renamed).collect())
    versions.refresh(spark, out, merged, merge_catalog(inputs.catalog, read_catalog_updates(spark, folder)))
    assert {r.file_name for r in versions.read_current(spark, out).collect()} == {"b.txt"}
    assert len(stored_files(out)) == len(before) + len(new)


def test_every_run_is_reported(spark, folder, scratch):
    inputs, out = read_inputs(spark, folder), f"{scratch}/out"
    early = Inputs(inputs.catalog, inputs.listing.where(F.col("path") != "b.txt.gz"), inputs.lines)
    for given, cutoff in ((early, T0), (inputs, LATER), (inputs, LATER)):
        versions.update(spark, given, out, cutoff=cutoff)
    assert bag(versions.reports(spark, out).collect()) == bag([
        (1, "a.txt", "ok", 6, 2), (1, "b.txt", "missing", 0, 0), (1, "c.txt", "missing", 0, 0), (1, "d.txt", "bad_header", 0, 1), (1, "e.txt", "ok", 0, 0),
        (2, "b.txt", "ok", 2, 0), (2, "c.txt", "missing", 0, 0), (3, "c.txt", "missing", 0, 0),
    ])
    runs = versions.read_ledger(spark, out).where("file_name is null").orderBy("run").collect()
    assert [(r.run, r.cutoff) for r in runs] == [(1, T0), (2, LATER), (3, LATER)]
    assert {r.reason for r in spark.read.parquet(versions.quarantine_path(out)).collect()} == {"bad_header", "bad_weight", "missing_cell"}
