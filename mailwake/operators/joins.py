"""A many-to-one lookup join for enriching events with contacts, messages or emails, and filters that prune join inputs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_or, broadcast, col, expr

from mailwake.scratch import materialize

# A Bloom filter has at most 2 ** 21 rows, each holding a word index and a 64-bit word.
_FILTER_WORD_BITS = 21


def lookup(
    facts: DataFrame, table: DataFrame, keys: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``facts`` to a ``table`` that has one row per key, using null-safe equality.

    The facts may be heavily skewed. Spark broadcasts ``table`` while it is under the session's broadcast threshold;
    above that, adaptive query execution splits the skewed partition across tasks. This requires both sides to be
    shuffled for the join itself, which does not happen for a table that was just grouped by the join key. Null-safe
    equality hashes differently from a grouping, so it forces a dedicated shuffle on both sides.
    """
    aliases = {
        key: f"_lookup_{key}" for key in ([keys] if isinstance(keys, str) else keys)
    }
    join_condition = expr(
        " AND ".join(f"{key} <=> {alias}" for key, alias in aliases.items())
    )
    return facts.join(table.withColumnsRenamed(aliases), join_condition, how).drop(
        *aliases.values()
    )


def filter_affected_partitions(
    table: DataFrame, changes: DataFrame, column: str
) -> DataFrame:
    """Keep the rows of ``table`` whose value in the partition ``column`` appears in ``changes``.

    Dynamic partition pruning skips the files of all other partitions. The broadcast side has one row per partition.
    Spark only prunes when that side has a filter and is not cached, so it is materialized as a scratch table and
    given an always-true filter.
    """
    affected_partitions = materialize(changes.groupBy(column).count()).filter(
        "count > 0"
    )
    return table.join(broadcast(affected_partitions), column, "left_semi")


class KeyBloomFilter:
    """A Bloom filter over a DataFrame's keys, used to split a much larger table in two without shuffling it.

    The filter is a bounded-size table of 64-bit ``words``, so it can always be broadcast. With ten million keys the
    false positive rate is about 1%; more keys raise that rate but never cause false negatives. Reducing ``word_bits``
    by one halves both the maximum size and the key capacity.
    """

    def __init__(
        self, df: DataFrame, keys: Sequence[str], word_bits: int = _FILTER_WORD_BITS
    ):
        key_hash = f"xxhash64({', '.join(keys)})"
        self._place = expr(f"shiftrightunsigned({key_hash}, {64 - word_bits})")
        self._mask = expr(
            " | ".join(
                f"shiftleft(1L, int(shiftright({key_hash}, {shift}) & 63))"
                for shift in (0, 6, 12)
            )
        )
        self.words = df.groupBy(self._place.alias("_place")).agg(
            bit_or(self._mask).alias("_word")
        )

    def maybe_in(self, table: DataFrame) -> DataFrame:
        """Return all rows whose key is in the filter, plus any false positives."""
        return self._probe(table, "left_semi")

    def not_in(self, table: DataFrame) -> DataFrame:
        """Return the complement of :meth:`maybe_in`: rows whose key is definitely not in the filter."""
        return self._probe(table, "left_anti")

    def _probe(self, table: DataFrame, how: str) -> DataFrame:
        might_contain = (self._place == col("_place")) & (
            col("_word").bitwiseAND(self._mask) == self._mask
        )
        return table.join(broadcast(self.words), might_contain, how)
