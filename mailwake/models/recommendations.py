"""Recommend the messages a contact has not yet received and is most likely to respond to.

Response probability is modelled as the contact's response rate times the message's lift (``appeal``). Lift compares a
message's actual responses with those expected from its recipients' response rates on other messages, which controls
for both audience engagement and audience size.

All contacts therefore share one global ranking, filtered by the messages each has already received. Every statistic
is aggregated from observed (contact, message) pairs, which avoids both a message-by-message and a contact-by-message
cross join.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    expr,
    least,
    lit,
    posexplode,
    sequence,
    size,
)

from mailwake.functions.actions import is_activity_type
from mailwake.operators.joins import lookup
from mailwake.operators.ordering import with_global_row_number
from mailwake.scratch import frees_scratch, materialize, materialize_measured
from mailwake.vocabulary import CLICK, OPEN

# Smoothing pseudo-counts: PRIOR_MESSAGES shrinks a contact's response rate towards the global rate, and
# PRIOR_RESPONSES shrinks a message's lift towards 1.
PRIOR_MESSAGES = 2
PRIOR_RESPONSES = 20


@frees_scratch
def next_message_recommendations(
    activities: DataFrame, messages: DataFrame, places: int = 3
) -> DataFrame:
    """Return the top ``places`` messages for each contact in ``activities``, excluding those it has events for.

    ``score`` is the estimated probability of an open or click. Ties are broken by ascending message id.
    """
    interactions = activities.groupBy("contact_id", "message_id").agg(
        F.max(is_activity_type(OPEN, CLICK).cast("int")).alias("liked")
    )
    interactions, metrics = materialize_measured(interactions, rate=avg("liked"))
    prior = PRIOR_MESSAGES * (metrics["rate"] or 0.0)
    contact_aggs = (F.sum("liked") + prior).alias("likes"), (
        count("*") + PRIOR_MESSAGES
    ).alias("chances")

    message_stats = (
        lookup(
            interactions,
            interactions.groupBy("contact_id").agg(*contact_aggs),
            "contact_id",
        )
        .groupBy("message_id")
        .agg(
            F.sum("liked").alias("responses"),
            F.sum(expr("(likes - liked) / (chances - 1)")).alias("expected"),
        )
    )
    lift = F.round(
        (col("responses") + PRIOR_RESPONSES) / (col("expected") + PRIOR_RESPONSES), 9
    )
    message_lifts = messages.join(message_stats, "message_id", "left").withColumn(
        "appeal", coalesce(lift, lit(1.0))
    )
    ranking = with_global_row_number(
        materialize(message_lifts.withColumn("order", -col("appeal"))),
        ["order", "message_id"],
        "rank",
    )

    # For a contact who has received n messages, the top places + n ranks always include enough unseen candidates.
    unseen_ranks = array_except(
        sequence(lit(0).cast("long"), size("had") + places - 1), "had"
    )
    candidates = (
        lookup(interactions, ranking.select("message_id", "rank"), "message_id", "left")
        .groupBy("contact_id")
        .agg(*contact_aggs, collect_list("rank").alias("had"))
        .select(
            "*", posexplode(F.slice(unseen_ranks, 1, places)).alias("position", "rank")
        )
    )
    score = least(expr("likes / chances * appeal"), lit(1.0))
    return lookup(candidates, ranking, "rank").select(
        "contact_id",
        (col("position") + 1).alias("place"),
        "message_id",
        "message_name",
        score.alias("score"),
    )
