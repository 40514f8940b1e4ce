"""Row positions within groups without putting a whole group into one task.

A window ``row_number().over(partitionBy(group).orderBy(order))`` sends every row of a
group to a single task, which fails when one group (one country, one company) holds a
large share of the table. :func:`positions_within` numbers rows the way a distributed
``zipWithIndex`` does instead:

1. range-partition the rows by ``(group, order)`` and sort each partition, so every task
   holds contiguous sorted slices and a large group is spread over many tasks. The slices
   are checkpointed: Spark samples the range boundaries anew whenever it computes them, and
   the counts and rows below must come from the same slices;
2. tag rows with ``monotonically_increasing_id``, which counts up by one per row inside a
   partition, so a row's index inside its slice is its id minus the slice's smallest id;
3. count rows per ``(task, group)`` slice - at most tasks x groups rows - and turn the
   counts into starting offsets with a running sum per group;
4. add the offset to the index inside the slice.

No step holds more than one partition's rows, whatever the size of a group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from leadsmith.session import shared_dir


def positions_within(df: DataFrame, group: str, order: str, out: str = "position",
                     partitions: int | None = None) -> DataFrame:
    """Add ``out``: the 0-based position of each row within its ``group`` by ``order``.

    ``order`` must be unique within a group. ``partitions`` defaults to the session's
    shuffle partition count.
    """
    shared_dir(df.sparkSession)
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sliced = (
        df.repartitionByRange(n, F.col(group), F.col(order))
        .sortWithinPartitions(group, order)
        .withColumn("_slice", F.spark_partition_id())
        .withColumn("_mid", F.monotonically_increasing_id())
        .checkpoint()
    )
    counts = sliced.groupBy(group, "_slice").agg(F.count("*").alias("_n"), F.min("_mid").alias("_first_mid"))
    before = Window.partitionBy(group).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(group, "_slice", "_first_mid", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    joined = sliced.join(offsets, [group, "_slice"], "left")
    position = F.col("_offset") + F.col("_mid") - F.col("_first_mid")
    return joined.withColumn(out, position.cast("bigint")).drop("_slice", "_mid", "_first_mid", "_offset")
