"""Reading a raw folder of compressed edge-list files gives the same inputs and
output as the tables describing that folder."""

import bz2
import datetime
import gzip
import os

import pytest

from edgeweave.operators.catalog import CatalogError
from edgeweave.operators.lines import enriched_edges
from edgeweave.sources.folder import folder_cells, read_folder, scan_folder, stage_folder
from edgeweave.sources.tables import read_inputs
from tests.helpers import bag, small_folder

CATALOG_HEADER = "File_Name\tNetwork_Group_Name\tNetwork_Name\tSource\tPubmed_ID"


def write_raw_folder(spark, tables: str, raw: str) -> None:
    """Write the files the small made-up tables describe: catalog, edge files
    under their suffixes, and a bookkeeping file; set each file's time."""
    os.makedirs(raw)
    catalog = sorted(spark.read.parquet(f"{tables}/networks.parquet").collect(), key=lambda r: r.line_no)
    listing = spark.read.parquet(f"{tables}/input_files.parquet").collect()
    lines = spark.read.parquet(f"{tables}/interactions.parquet").collect()
    for f in listing:
        if f.path == "networks.txt.gz":
            body = [CATALOG_HEADER] + [
                "\t".join(v or "" for v in (r.file_name, r.network_group_name, r.network_name, r.source, r.pubmed_id))
                for r in catalog
            ]
        else:
            rows = [r for r in lines if r.path == f.path]
            cells = [[c for c in (r.gene_a, r.gene_b, r.weight) if c is not None] for r in rows]
            body = ([f.header_line] if f.header_line is not None else []) + ["\t".join(c) for c in cells]
        data = ("\n".join(body) + "\n").encode() if body else b""
        name = os.path.join(raw, f.path)
        if f.path.endswith(".gz"):
            data = gzip.compress(data)
        elif f.path.endswith(".bz2"):
            data = bz2.compress(data)
        with open(name, "wb") as out:
            out.write(data)
        stamp = f.modified_at.replace(tzinfo=datetime.timezone.utc).timestamp()
        os.utime(name, (stamp, stamp))


@pytest.fixture(scope="module")
def folders(spark, tmp_path_factory):
    base = tmp_path_factory.mktemp("raw")
    tables = small_folder(spark, str(base / "tables"))
    raw = str(base / "raw")
    write_raw_folder(spark, tables, raw)
    return tables, raw, str(base)


def visible(rows, read):
    """Listing rows of a raw folder: Spark hides names starting with ``_`` or
    ``.``, and only files that were read have a header."""
    return [(path, at, header if path in read else None) for path, at, header in rows if not path.startswith(("_", "."))]


LISTED = {"a.txt.gz", "b.txt.gz", "d.txt.gz", "e.txt.gz"}


def test_folder_gives_the_tables(spark, folders):
    tables, raw, base = folders
    got = read_folder(spark, raw, base + "/stage-all")
    want = read_inputs(spark, tables)
    assert bag(got.catalog.collect()) == bag(want.catalog.collect())
    assert bag(got.listing.collect()) == bag(visible(want.listing.collect(), LISTED))
    assert bag(got.lines.collect()) == bag(r for r in want.lines.collect() if r.path in LISTED)


def test_odd_names_and_lines(spark, tmp_path):
    name = "a b[1]+5%é.txt"
    raw = tmp_path / "raw"
    raw.mkdir()
    (raw / "networks.txt.bz2").write_bytes(bz2.compress(f"{CATALOG_HEADER}\r\n{name}\tG\t\tS\t012\r\n".encode()))
    body = '\ufeffGene_A\tGene_B\tWeight\r\n"x\t y \t1\r\n\r\n\n\t\t\nz\na\x01b\tc\t2\t3\n#\t\\\t'
    (raw / f"{name}.bz2").write_bytes(bz2.compress(body.encode()))
    folder = scan_folder(spark, str(raw), str(tmp_path / "stage"), suffix=".bz2")
    assert [tuple(r) for r in folder.catalog.collect()] == [(name, 2, "G", None, "S", "012")]
    assert bag(folder_cells(folder, ".bz2").collect()) == bag([
        (name, True, 3, "\ufeffGene_A", "Gene_B", "Weight"), (name, False, 3, '"x', " y ", "1"), (name, False, 3, "", "", ""),
        (name, False, 1, "z", None, None), (name, False, 4, "a\x01b", "c", "2"), (name, False, 3, "#", "\\", ""),
    ])
    inputs = read_folder(spark, str(raw), str(tmp_path / "stage-2"), suffix=".bz2")
    good = enriched_edges(inputs, ".bz2").select("gene_a", "gene_b", "weight")
    assert bag(good.collect()) == bag([('"x', " y ", 1.0), ("#", "\\", None)])


def test_catalog_naming_a_file_twice_is_refused(spark, tmp_path):
    raw = tmp_path / "raw"
    raw.mkdir()
    (raw / "networks.txt.gz").write_bytes(gzip.compress(f"{CATALOG_HEADER}\na.txt\na.txt\n".encode()))
    with pytest.raises(CatalogError, match="repeated"):
        read_folder(spark, str(raw), str(tmp_path / "stage"), max_files=1)


def test_staged_folder_reads_as_tables(spark, folders):
    tables, raw, base = folders
    stage = stage_folder(spark, raw, base + "/staged")
    got = read_inputs(spark, stage)
    assert bag(got.lines.collect()) == bag(r for r in read_inputs(spark, tables).lines.collect() if r.path in LISTED)


def test_catalog_header_is_checked(spark, tmp_path):
    raw = tmp_path / "bad"
    raw.mkdir()
    (raw / "networks.txt.gz").write_bytes(gzip.compress(b"File_Name\tGroup\na.txt\tX\n"))
    with pytest.raises(ValueError, match="catalog header"):
        read_folder(spark, str(raw), str(tmp_path / "stage"))
