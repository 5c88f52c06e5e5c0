"""Multi-touch conversion attribution using removal effects in a Markov chain of message open paths.

Spark aggregates the events into message-to-message transition counts. Let N be the chain's fundamental matrix
(expected visit counts), and a(m) the probability of converting from message m. A path reaches m with probability
N[start, m] / N[m, m], and removing m lowers the conversion probability by that value times a(m). Solving the chain
once therefore gives the removal effect of every message.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    count_if,
    isnotnull,
    isnull,
    lit,
    try_divide,
    unix_seconds,
)

from mailwake.functions.actions import is_activity_type
from mailwake.functions.text import has_value
from mailwake.functions.times import is_plausible_time
from mailwake.operators.chains import BLOCK_STATES, MAX_PASSES, expected_visits
from mailwake.operators.joins import lookup
from mailwake.operators.ordering import with_global_row_number
from mailwake.scratch import frees_scratch
from mailwake.vocabulary import CONVERSION, OPEN

# Initial state of every path. It cannot collide with a message, because empty message ids are filtered out.
START_STATE = ""


@frees_scratch
def message_path_attribution(
    feed: DataFrame, block_states: int = BLOCK_STATES, max_passes: int = MAX_PASSES
) -> DataFrame:
    """Return each message's path count and the share of the conversion probability that remains if it is removed.

    States are numbered by their message's average open time, so that most transitions stay within a block of states.
    """
    visits = _ordered_visits(feed)
    avg_open_times = visits.groupBy("message_id").agg(
        avg(unix_seconds("activity_ts")).alias("read_at")
    )
    start_state = feed.sparkSession.range(1).select(lit(START_STATE), lit(None))
    states = with_global_row_number(
        avg_open_times.union(start_state), ["read_at", "message_id"], "number"
    ).drop("read_at")
    transitions = _transition_probabilities(visits)
    for state_column in ("source", "target"):
        transitions = (
            lookup(
                transitions, states.toDF(state_column, "number"), state_column, "left"
            )
            .withColumn(state_column, col("number"))
            .drop("number")
        )
    removal_effects = (
        expected_visits(
            transitions.withColumnRenamed("converting", "reward"),
            states.count(),
            block_states,
            max_passes,
        )
        .join(states.withColumnRenamed("number", "state"), "state")
        .selectExpr(
            "message_id AS state", "from_start / from_itself * total_reward AS via"
        )
    )
    baseline_probability = (
        removal_effects.filter(col("state") == START_STATE).select("via").scalar()
    )
    remaining_shares = removal_effects.select(
        col("state").alias("message_id"),
        F.abs(1 - try_divide("via", baseline_probability)).alias("remaining_share"),
    )
    path_counts = visits.groupBy("message_id").agg(
        count_distinct("contact_id").alias("path_count")
    )
    return path_counts.join(remaining_shares, "message_id")


def _ordered_visits(feed: DataFrame) -> DataFrame:
    """Return the opens up to each contact's first conversion, numbered in path order using a distributed sort."""
    valid_events = feed.filter(
        is_plausible_time("activity_ts")
        & has_value("contact_id")
        & has_value("message_id")
    )
    first_conversions = (
        valid_events.filter(is_activity_type(CONVERSION))
        .groupBy("contact_id")
        .agg(F.min("activity_ts").alias("ends_at"))
    )
    opens = (
        lookup(
            valid_events.filter(is_activity_type(OPEN)),
            first_conversions,
            "contact_id",
            "left",
        )
        .filter(isnull("ends_at") | (col("activity_ts") <= col("ends_at")))
        .select(
            "contact_id",
            "activity_ts",
            "seq",
            "message_id",
            isnotnull("ends_at").alias("converts"),
        )
    )
    return with_global_row_number(opens, ["contact_id", "activity_ts", "seq"], "place")


def _transition_probabilities(visits: DataFrame) -> DataFrame:
    """Compute the probability (``chance``) of each transition, excluding self-loops.

    A null ``target`` marks the end of a path. ``converting`` is the probability of converting directly from ``source``.
    """
    sources = visits.selectExpr(
        "contact_id", "place + 1 AS place", "message_id AS source", "converts"
    )
    targets = visits.selectExpr("contact_id", "place", "message_id AS target")
    transition_counts = (
        sources.join(targets, ["place", "contact_id"], "full")
        .fillna({"source": START_STATE})
        .filter(~col("source").eqNullSafe(col("target")))
        .groupBy("source", "target")
        .agg(
            count("*").alias("steps"),
            count_if(col("converts") & isnull("target")).alias("conversions"),
        )
    )
    source_totals = transition_counts.groupBy("source").agg(
        F.sum("steps").alias("leaving"), F.sum("conversions").alias("converted")
    )
    return transition_counts.join(source_totals, "source").selectExpr(
        "source",
        "target",
        "steps / leaving AS chance",
        "conversions / leaving AS converting",
    )
