"""Writes and pair groupings move rows between tasks no more often than they must."""

import re

from pyspark.sql import DataFrameWriter

from edgeweave import schemas
from edgeweave.operators.communities import _kept, _move
from edgeweave.operators.evidence import network_backbone
from edgeweave.operators.graph import combined_network, gene_degree, group_combined_network, network_overlap, pair_support
from edgeweave.session import fixed_layout
from edgeweave.sinks.jsonl import cap_partitions, write_stage
from tests.helpers import bag

RECORDS = "file_name string, gene_a string, gene_b string, weight double, network_group_name string"


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_a_cap_with_a_file_for_every_core_moves_no_rows(spark):
    rows = spark.range(0, 100, 1, 40)
    capped = cap_partitions(rows, 16)
    assert "Exchange" not in plan(capped)
    assert capped.rdd.getNumPartitions() == 16
    assert cap_partitions(rows, 2).rdd.getNumPartitions() == 2


def test_the_combined_network_deals_its_records_out_once(spark):
    records = spark.createDataFrame([("a.txt", "G1", "G2", 0.5, "Pathway"), ("b.txt", "G2", "G1", 0.25, "Pathway")], RECORDS)
    found = combined_network(records)
    assert plan(found).count("Exchange") == 1
    assert [tuple(r) for r in found.collect()] == [("G1", "G2", 2, 1, 2, 0.75, 0.5)]


def test_a_stage_is_written_without_sorting_and_the_setting_is_put_back(spark, scratch, monkeypatch):
    key, seen = "spark.sql.maxConcurrentOutputFileWriters", []
    old, write = spark.conf.get(key), DataFrameWriter.parquet
    monkeypatch.setattr(DataFrameWriter, "parquet", lambda self, path: (seen.append(spark.conf.get(key)), write(self, path)))
    records = spark.createDataFrame([("a.txt", "G1", "G2", 0.5, group, "Net", "SRC", None) for group in ("Pathway", "Predicted", None)], schemas.EDGE_RECORD)
    write_stage(records, scratch + "/stage")
    assert int(seen[0]) > 0 and spark.conf.get(key) == old
    assert bag(spark.read.parquet(scratch + "/stage").select(records.columns).collect()) == bag(records.collect())


# Made-up records: G1-G2 in three networks, G1-G3 in two, G2-G3 in one.
SUPPORTED = [
    ("a.txt", "G1", "G2", 0.5, "Pathway"), ("b.txt", "G2", "G1", 0.25, "Pathway"), ("c.txt", "G1", "G2", None, None),
    ("a.txt", "G1", "G3", 0.5, "Pathway"), ("a.txt", "G3", "G1", 0.5, "Pathway"), ("b.txt", "G1", "G3", 0.5, "Pathway"), ("b.txt", "G2", "G3", 0.5, "Pathway"),
]


def test_pairs_are_counted_in_passing_without_holding_a_task_s_rows(spark):
    again = [("a.txt", "G2", "G1", 0.25, "Pathway"), ("d.txt", "G1", "G2", 0.5, None), ("e.txt", "G1", "G2", 1.0, "Predicted")]
    records = spark.createDataFrame([*SUPPORTED, *again], RECORDS)
    found = group_combined_network(records)
    assert "Aggregate" not in plan(found)
    one_group = [("Pathway", "G1", "G3", 2, 3, 1.5, 0.5), ("Pathway", "G2", "G3", 1, 1, 0.5, 0.5)]
    assert bag(found.collect()) == bag([("Pathway", "G1", "G2", 2, 3, 1.0, 0.5), (None, "G1", "G2", 1, 1, 0.5, 0.5), ("Predicted", "G1", "G2", 1, 1, 1.0, 1.0), *one_group])
    assert bag(combined_network(records).collect()) == bag([("G1", "G2", 4, 2, 5, 2.5, 1.0), ("G1", "G3", 2, 1, 3, 1.5, 0.5), ("G2", "G3", 1, 1, 1, 0.5, 0.5)])


def test_a_record_is_not_repeated_for_every_distinct_count(spark):
    found = gene_degree(spark.createDataFrame([*SUPPORTED, ("d.txt", "G3", "G3", 0.1, None)], RECORDS))
    assert "Expand" not in plan(found)
    assert bag(found.collect()) == bag([("G1", 6, 2, 3, 1), ("G2", 4, 2, 3, 1), ("G3", 5, 2, 3, 1)])


def test_the_backbone_deals_its_records_out_once(spark):
    with fixed_layout(spark):
        shown = plan(network_backbone(spark.createDataFrame(SUPPORTED, RECORDS)))
    assert len(re.findall(r"[-+] Exchange .*REPARTITION_BY_COL", shown)) == 1


def test_links_stay_in_place_while_genes_change_communities(spark):
    pairs = [("G1", "G2", 1.0), ("G2", "G3", 2.0), ("G4", "G4", 1.0)]
    links = _kept(spark.createDataFrame([*pairs, *[(b, a, w) for a, b, w in pairs[:2]]], "a string, b string, weight double"))
    labels = spark.createDataFrame([("G1", "G1", 1.0), ("G2", "G2", 3.0), ("G3", "G3", 2.0), ("G4", "G4", 1.0)], "node string, label string, strength double")
    with fixed_layout(spark):
        moves = [_move(links, labels, 7.0, turn, 4) for turn in (0, 1)]
        assert not re.search(r"hashpartitioning\((b#|a#\d+, label#)", plan(moves[0]))
        # Every gene has its turn in one of the two halves; G4 has no partner to go to.
        moved = {r.node: r.label for half in moves for r in half.collect() if r.label != r.node}
    links.unpersist()
    assert moved == {"G1": "G2", "G2": "G3", "G3": "G2"}


def test_networks_are_compared_without_joining_all_pairs(spark):
    found = network_overlap(spark.createDataFrame(SUPPORTED, RECORDS))
    assert not re.search(r"Join \[lo", plan(found))
    assert bag(found.collect()) == bag([("a.txt", "b.txt", 2, 2, 3, 2 / 3), ("a.txt", "c.txt", 1, 2, 1, 0.5), ("b.txt", "c.txt", 1, 3, 1, 1 / 3)])


def test_names_are_gathered_for_supported_pairs_alone(spark):
    found = pair_support(spark.createDataFrame(SUPPORTED, RECORDS))
    # From the result down to the records.
    assert re.search(r"collect_list.*Filter \(networks", plan(found), re.DOTALL)
    assert [tuple(r) for r in found.collect()] == [("G1", "G2", 3, 1, ["a.txt", "b.txt", "c.txt"])]
