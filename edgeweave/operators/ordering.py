"""Positions of rows in a sorted order, computed without one-task windows.

A window ``row_number() OVER (PARTITION BY g ORDER BY k)`` sends every row of
a group to one task, so a hub gene holding a large share of all edges would
run in a single task. Here the rows are range-partitioned on the full sort
key (made unique with a scan-order tie-breaker, so even one hot group spreads
over many partitions), numbered inside each partition, and corrected for the
groups that began in an earlier partition.

The range bounds come from sampling, which differs between two executions of
the same plan, so the sorted rows are written to the shared folder once, as
compressed Parquet, and both the counts and the numbering read that copy.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from edgeweave.session import new_run_dir


def _number_runs(batches: Iterator[pa.RecordBatch], group: str) -> Iterator[pa.RecordBatch]:
    """Sorted batches with ``_place``, each row's 0-based place among the partition's rows of its group."""
    last, seen = None, 0
    for batch in batches:
        if not batch.num_rows:
            continue
        values = batch.column(group)
        codes = values.dictionary_encode(null_encoding="encode").indices.to_numpy()
        at = np.arange(len(codes))
        starts = np.concatenate(([True], codes[1:] != codes[:-1]))
        place = at - np.maximum.accumulate(np.where(starts, at, 0))
        if seen and values[0].as_py() == last:
            place[codes == codes[0]] += seen
        last, seen = values[-1].as_py(), int(place[-1]) + 1
        yield batch.append_column("_place", pa.array(place, pa.int64()))


def positions(df: DataFrame, group: str | None, order: list, name: str = "pos", partitions: int | None = None) -> DataFrame:
    """Add ``name``: the 0-based place of each row within its ``group`` when
    sorted ascending by ``order`` (nulls first, NaN after every number).

    Rows equal in ``order`` are numbered in input order. ``group=None`` numbers
    the whole table. The number of range partitions is fixed so that adaptive
    execution does not re-split them. Only a group that goes on from one
    partition to the next needs a correction, so there are fewer of these than
    partitions.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    cols = list(df.columns)
    g = group or "_group"
    keyed = df.withColumn("_tie", F.monotonically_increasing_id())
    if group is None:
        keyed = keyed.withColumn(g, F.lit(0))
    keys = [F.col(g).asc_nulls_first()] + [F.col(c).asc_nulls_first() for c in order] + [F.col("_tie")]
    ranged = keyed.repartitionByRange(n, *keys).sortWithinPartitions(*keys).drop("_tie").withColumn("_part", F.spark_partition_id())
    schema = StructType([*ranged.schema.fields, StructField("_place", LongType())])
    if group is None:
        # A partition holds one group's rows alone: the lower 33 bits of the id count them.
        numbered = ranged.withColumn("_place", F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1)))
    else:
        numbered = ranged.mapInArrow(lambda batches: _number_runs(batches, g), schema)
    folder = new_run_dir(spark, "positions")
    numbered.write.option("compression", "zstd").parquet(folder)
    stored = spark.read.schema(schema).parquet(folder)
    blocks = stored.groupBy("_part", g).agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy(g).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    continued = blocks.select(F.col("_part").alias("_p"), F.col(g).alias("_g"), F.sum("_n").over(earlier).alias("_before")).where("_before > 0")
    joined = stored.join(F.broadcast(continued), (F.col("_part") == F.col("_p")) & F.col(g).eqNullSafe(F.col("_g")), "left")
    return joined.select(*cols, (F.col("_place") + F.coalesce("_before", F.lit(0))).alias(name))
