"""Upserts on plain DataFrames: each function takes the current table and returns the updated one."""

from collections.abc import Mapping, Sequence
from datetime import datetime
from enum import Enum

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, isnull, lit, struct, when

from mailwake.operators.joins import lookup

AUDIT_TIMESTAMP_COLUMNS = ("added_at", "modified_at")


class MergeRule(Enum):
    """The aggregate that merges a column across rows with the same key. LEAST, GREATEST and ADD ignore nulls."""

    KEEP = "min_by({column}, {arrival})"
    OVERWRITE = "max_by({column}, {arrival})"
    LEAST = "min({column})"
    GREATEST = "max({column})"
    ADD = "sum({column})"

    def fold(self, column: str, arrival: str = "") -> Column:
        """Build the aggregate for a column. ``arrival`` is the SQL ordering expression used by KEEP and OVERWRITE."""
        return expr(f"{self.value.format(column=column, arrival=arrival)} AS {column}")


def upsert(
    target: DataFrame,
    batch: DataFrame,
    keys: Sequence[str],
    rules: Mapping[str, MergeRule],
    order_by: Sequence[str] = (),
) -> DataFrame:
    """Upsert ``batch`` into ``target`` as if its rows were applied sequentially in ``order_by`` order.

    Columns without a rule keep the value from the key's first row, whether existing or new. ``batch`` must have the
    columns of ``target`` and of ``order_by``, which is only needed when the batch can contain duplicate keys.

    Existing and new rows go through a single aggregation, so there is one shuffle and hot keys are pre-aggregated.
    """
    columns = target.columns
    value_columns = [name for name in columns if name not in keys]
    if invalid_columns := set(rules) - set(value_columns):
        raise ValueError(
            f"rules name columns that are keys or not in the table: {sorted(invalid_columns)}"
        )
    incoming = batch.selectExpr(
        *columns, f"struct({', '.join(order_by) or 0}) AS _order"
    )
    combined = target.unionByName(incoming, allowMissingColumns=True)
    # Existing rows have a null _order. Wrapped in a struct, it sorts before every new row instead of being ignored.
    aggregates = (
        rules.get(name, MergeRule.KEEP).fold(name, arrival="struct(_order)")
        for name in value_columns
    )
    return combined.groupBy(*keys).agg(*aggregates).selectExpr(*columns)


def with_change_tracking(
    before: DataFrame, after: DataFrame, keys: Sequence[str], as_of: datetime
) -> DataFrame:
    """Add ``change_kind``, ``added_at`` and ``modified_at`` to ``after`` by comparing it with ``before``.

    ``before`` must have the columns of ``after`` plus both audit timestamps. Unchanged rows keep their timestamps.
    """
    values = struct(*(name for name in after.columns if name not in keys))
    joined = lookup(
        after,
        before.select(*keys, *AUDIT_TIMESTAMP_COLUMNS, values.alias("_before")),
        keys,
        "left",
    )
    is_inserted = isnull("_before")
    is_changed = ~is_inserted & ~values.eqNullSafe(col("_before"))
    return joined.select(
        *after.columns,
        when(is_inserted, "inserted")
        .when(is_changed, "changed")
        .otherwise("unchanged")
        .alias("change_kind"),
        update_timestamp_if(is_inserted, "added_at", as_of).alias("added_at"),
        update_timestamp_if(is_changed, "modified_at", as_of).alias("modified_at"),
    )


def update_timestamp_if(condition: Column, column: str, as_of: datetime) -> Column:
    """Return ``as_of`` where the condition is true, otherwise the column's existing value."""
    return when(condition, lit(as_of)).otherwise(col(column))
