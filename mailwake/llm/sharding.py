"""Build shards with the same source distribution using proportional stratified interleaving.

The rows of each source are shuffled and spaced evenly over the interval from 0 to 1. Sorting all rows by this
fractional rank interleaves the sources, so every contiguous range, including every shard and every shard prefix,
matches the overall distribution. Both sorts are distributed and shuffle only a short key per row, so a source can be
of any size.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    expr,
    least,
    lit,
    sequence,
    sha2,
    shiftrightunsigned,
    struct,
    substring,
    to_json,
    unhex,
    xxhash64,
)

from mailwake.llm.support.steps import (
    materialize_lookup_table,
    store,
    materialize_with_metrics,
)
from mailwake.operators.joins import lookup
from mailwake.operators.ordering import with_global_row_number
from mailwake.scratch import owned_scratch

# Duplicates of a row are numbered in blocks of this size, which are spread across tasks to avoid skew.
_COPIES_PER_BLOCK = 10_000

_ROW_KEY = "_shard_row_key"
_EXACT_TIMES = dict.fromkeys(
    ("timestampFormat", "timestampNTZFormat"), "yyyy-MM-dd HH:mm:ss.SSSSSS"
)


def assign_shards(
    df: DataFrame, shards: int, strata: Sequence[str] = ("source",), seed: int = 0
) -> DataFrame:
    """Add a zero-based ``shard`` number and a ``slot``, the zero-based consecutive row number within the shard.

    Shard sizes differ by at most one row. With ``k`` strata, a stratum that makes up a fraction ``w`` of all rows
    deviates from that fraction by less than ``2 * (1 + k * w)`` rows in any contiguous range of a shard. The result
    depends only on the row values and the seed, not on input order or partitioning.

    No id column is required. Text is only hashed, so it can be long, empty or null. Null is treated as a regular
    stratum. Duplicate rows are kept and shuffled independently. Existing ``shard`` and ``slot`` columns are replaced.
    With fewer rows than shards, some shards are empty, and empty input gives empty output.
    """
    if shards < 1:
        raise ValueError("there must be at least one shard")
    df = df.drop("shard", "slot")
    keyed = df.withColumn(_ROW_KEY, _digest(struct("*")))
    key_counts, metrics = materialize_with_metrics(
        keyed.groupBy(_ROW_KEY, _digest(struct(*strata)).alias("stratum")).agg(
            count("*").alias("copies")
        ),
        total=F.sum("copies"),
        repeated=count_if(col("copies") > 1),
    )
    assignments = _split_into_shards(
        _interleave_strata(_explode_copies(key_counts), seed),
        shards,
        max(metrics["total"], 1),
    )
    sharded = keyed.join(
        materialize_lookup_table(
            assignments.filter("copies = 1").drop("copies"), row_bytes=32
        ),
        _ROW_KEY,
    )
    if metrics["repeated"]:
        duplicate_keys = materialize_lookup_table(
            key_counts.filter("copies > 1").select(_ROW_KEY), row_bytes=16
        )
        deduplicated = store(
            keyed.join(duplicate_keys, _ROW_KEY, "left_semi").dropDuplicates([_ROW_KEY])
        )
        sharded = sharded.unionByName(
            assignments.filter("copies > 1").drop("copies").join(deduplicated, _ROW_KEY)
        )
    return sharded.drop(_ROW_KEY)


def write_shards(
    df: DataFrame,
    path: str,
    shards: int,
    strata: Sequence[str] = ("source",),
    seed: int = 0,
) -> DataFrame:
    """Write the output of :func:`assign_shards` to the new directory ``path`` and return a DataFrame that reads it.

    Each shard is a ``shard=<n>`` partition directory. Reading its Parquet files by name gives rows in slot order.
    """
    with owned_scratch(df.sparkSession):
        sharded = assign_shards(df, shards, strata, seed)
        sharded.orderBy("shard", "slot").write.partitionBy("shard").parquet(
            path, compression="zstd"
        )
    return df.sparkSession.read.schema(sharded.schema).parquet(path)


def _digest(values: Column) -> Column:
    return unhex(
        substring(
            sha2(to_json(values, {**_EXACT_TIMES, "timeZone": "UTC"}), 256), 1, 32
        )
    )


def _explode_copies(distinct: DataFrame) -> DataFrame:
    last_copy = least(col("first") + _COPIES_PER_BLOCK, "copies") - 1
    return (
        distinct.withColumn(
            "first",
            explode(sequence(lit(0), col("copies") - 1, lit(_COPIES_PER_BLOCK))),
        )
        .repartition(
            distinct.sparkSession.sparkContext.defaultParallelism, _ROW_KEY, "first"
        )
        .select(
            _ROW_KEY,
            "stratum",
            "copies",
            explode(sequence("first", last_copy)).alias("copy"),
        )
    )


def _interleave_strata(keys: DataFrame, seed: int) -> DataFrame:
    """Assign each row a global ``position``, ordered by its fractional rank within its stratum.

    Each stratum's ranks get a pseudorandom offset. Otherwise all single-row strata would cluster at the midpoint.
    """
    randomized = keys.withColumn("draw", xxhash64(lit(seed), _ROW_KEY, "copy"))
    shuffled = with_global_row_number(
        randomized, ["stratum", "draw", _ROW_KEY, "copy"], "place"
    )
    stratum_ranges = shuffled.groupBy("stratum").agg(
        F.min("place").alias("first"), count("*").alias("size")
    )
    offset = shiftrightunsigned(xxhash64(lit(seed), "stratum"), 32) / float(1 << 32)
    fractional_rank = (col("place") - col("first") + offset) / col("size")
    ranked = lookup(shuffled, stratum_ranges, "stratum").select(
        _ROW_KEY, "copies", "place", fractional_rank.alias("fraction")
    )
    return with_global_row_number(ranked, ["fraction", "place"], "position")


def _split_into_shards(positions: DataFrame, shards: int, total: int) -> DataFrame:
    sharded = positions.withColumn(
        "shard", expr(f"int(position * {shards} div {total})")
    )
    slot = expr(f"position - (shard * {total}L + {shards - 1}) div {shards}")
    return sharded.select(_ROW_KEY, "copies", "shard", slot.alias("slot"))
