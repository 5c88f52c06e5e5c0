"""Order-dependent operators that avoid sending an entire table, or all rows of a key, to a single task."""

import json
from collections.abc import Sequence
from datetime import timedelta
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    from_json,
    get,
    greatest,
    isnull,
    last,
    least,
    lit,
    monotonically_increasing_id,
    sequence,
    spark_partition_id,
    struct,
    unix_micros,
    when,
)

from mailwake.functions.times import MICROSECOND, shift_time, time_bucket
from mailwake.operators.joins import lookup
from mailwake.scratch import materialize

# Time block length as a multiple of the window span, so only a quarter of the rows are replicated to adjacent blocks.
SPANS_PER_BLOCK = 4


def with_global_row_number(
    df: DataFrame, order_by: Sequence[str], output_column: str
) -> DataFrame:
    """Add a zero-based global row number, ordered by ``order_by``. The ordering must have no ties.

    Rows are numbered within each range partition of a distributed sort. The result is materialized so that a task
    retry cannot change the partition boundaries, and only per-partition statistics are collected to the driver.
    """
    sorted_df = df.orderBy(*order_by)
    numbered = materialize(
        sorted_df.withColumns(
            {
                "_range": spark_partition_id(),
                output_column: monotonically_increasing_id(),
            }
        )
    )
    partition_stats = sorted(
        numbered.groupBy("_range").agg(F.min(output_column), count("*")).collect()
    )
    start_indexes = accumulate(
        (row_count for _, _, row_count in partition_stats), initial=0
    )
    offsets = {
        partition_id: start - min_id
        for (partition_id, min_id, _), start in zip(partition_stats, start_indexes)
    }
    offsets_json = json.dumps(
        [
            offsets.get(partition_id)
            for partition_id in range(max(offsets, default=0) + 1)
        ]
    )
    offset = get(from_json(lit(offsets_json), "array<bigint>"), "_range")
    return numbered.withColumn(output_column, col(output_column) + offset).drop(
        "_range"
    )


def sliding_sum(
    df: DataFrame,
    keys: Sequence[str],
    time_column: str,
    value_column: str,
    span: tuple[timedelta, timedelta],
    output_column: str,
) -> DataFrame:
    """Add the per-key sum of ``value_column`` from ``span[0]`` to ``span[1]`` after each row's time, inclusive.

    ``df`` must have one row per key and timestamp. Each key's rows are split into time blocks that are summed
    independently, with rows replicated to the adjacent blocks that need them. The sum is the difference of two
    running totals, so the cost does not grow with the number of rows in a span.
    """
    start_offset, end_offset = span
    block_length = (end_offset - start_offset) * SPANS_PER_BLOCK
    row_block = time_bucket(time_column, block_length)
    blocks = sequence(
        least(
            row_block, time_bucket(shift_time(time_column, -end_offset), block_length)
        ),
        greatest(
            row_block, time_bucket(shift_time(time_column, -start_offset), block_length)
        ),
    )
    block_window = Window.partitionBy(*keys, "_block").orderBy("_micros")

    def running_total(offset: timedelta) -> Column:
        frame = block_window.rangeBetween(
            Window.unboundedPreceding, offset // MICROSECOND
        )
        return coalesce(F.sum(value_column).over(frame), lit(0))

    return (
        df.withColumns({"_micros": unix_micros(time_column), "_block": explode(blocks)})
        .withColumn(
            output_column,
            running_total(end_offset) - running_total(start_offset - MICROSECOND),
        )
        .filter(col("_block") == row_block)
        .drop("_block", "_micros")
    )


def as_of_join(
    left: DataFrame, right: DataFrame, key: str, time_column: str, tolerance: timedelta
) -> DataFrame:
    """Left join each ``left`` row to its key's latest ``right`` row at or before it, if within ``tolerance``.

    ``right`` must have one row per key and timestamp. It is unioned with the distinct timestamps of ``left`` and
    forward-filled within each time block, which avoids a range join and spreads a hot key across its blocks.
    """
    block_length = tolerance * SPANS_PER_BLOCK
    row_block = time_bucket(time_column, block_length)
    expiry = shift_time(time_column, tolerance)
    payload = struct(
        *(name for name in right.columns if name not in (key, time_column))
    )
    candidates = right.select(
        key,
        time_column,
        explode(sequence(row_block, time_bucket(expiry, block_length))).alias("_block"),
        struct(expiry.alias("expiry"), payload.alias("payload")).alias("_mark"),
    )
    probes = left.select(key, time_column).distinct().withColumn("_block", row_block)
    is_probe = isnull("_mark")
    block_window = Window.partitionBy(key, "_block").orderBy(time_column, is_probe)
    latest = last("_mark", ignorenulls=True).over(
        block_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    unexpired_payload = when(
        col("_latest.expiry") >= col(time_column), col("_latest.payload")
    )
    matches = (
        candidates.unionByName(probes, allowMissingColumns=True)
        .withColumn("_latest", latest)
        .filter(is_probe)
        .select(key, time_column, unexpired_payload.alias("_answer"))
    )
    return lookup(left, matches, [key, time_column], "left").select(
        *left.columns, "_answer.*"
    )
