"""Places of rows in a sorted order, across partitions."""

from pyspark.sql import DataFrame

from edgeweave.operators.ordering import positions


def test_groups_go_on_across_partitions_and_null_is_a_group(spark):
    rows = [("hub", i) for i in range(40)] + [("b", 2), ("b", 1), (None, 5), (None, 4), ("z", 0)]
    found = positions(spark.createDataFrame(rows, "g string, v int").repartition(3), "g", ["v"], partitions=5)
    want = {("hub", i, i) for i in range(40)} | {("b", 1, 0), ("b", 2, 1), (None, 4, 0), (None, 5, 1), ("z", 0, 0)}
    got = [tuple(r) for r in found.collect()]
    assert len(got) == len(want) and set(got) == want


def test_a_whole_table_is_numbered_by_spark_alone(spark, monkeypatch):
    monkeypatch.delattr(DataFrame, "mapInArrow")
    rows = spark.createDataFrame([(i * 7 % 50,) for i in range(50)] + [(None,)], "v int").repartition(4)
    found = positions(rows, None, ["v"], partitions=6)
    assert sorted(((r.pos, r.v) for r in found.collect())) == [(0, None)] + [(i + 1, i) for i in range(50)]
