"""Link each message to the message it quotes, and order the resulting threads.

Handles skew: even a passage or thread that covers a third of all messages is never processed in a single task.
"""

from math import isqrt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    floor,
    inline,
    isnotnull,
    md5,
    size,
    sort_array,
    struct,
    to_json,
    unhex,
    when,
    xxhash64,
)

from mailwake.llm.quotations.parsing import PARSED_SCHEMA, parse_messages
from mailwake.llm.support.steps import store, materialize_with_metrics, sanitize_text
from mailwake.llm.support.tasks import with_batch_columns
from mailwake.operators.joins import lookup
from mailwake.operators.ordering import with_global_row_number
from mailwake.scratch import frees_scratch

MIN_QUOTED_SHARE = 0.5


@frees_scratch
def link_replies(messages: DataFrame, min_share: float = MIN_QUOTED_SHARE) -> DataFrame:
    """Link each message to its parent and assign its position in a conversation.

    Reads only ``message_id``, ``sent_at``, ``author`` and ``text``. The result has those columns, with quotes removed
    from ``text``, plus ``parent_id``, ``conversation_id`` (the root message's id), ``depth`` and ``turn``. Turns are
    numbered from 0 by depth and then time, so a reply always comes after its parent.

    Each quoted passage is matched to the latest earlier message that contains it as unquoted text. The parent is the
    message with the largest share of the first quote level, which must be at least ``min_share``. If there is none,
    deeper levels are tried. Ties go to the later message. Messages are ordered by time and then id, with nulls first.
    A message with null or empty text forms its own conversation. Duplicate rows are dropped.
    """
    messages = messages.select("message_id", "sent_at", "author", "text")
    parsed = with_batch_columns(
        messages, parse_messages, PARSED_SCHEMA, sanitize_text("text")
    )
    row_hash = md5(
        to_json(
            struct(
                "message_id",
                "sent_at",
                "author",
                "text",
                xxhash64("passages", "sent_at"),
            )
        )
    )
    parsed = store(parsed.withColumn("identity", unhex(row_hash)))
    sort_cols = ["sent_at", "message_id", "identity"]
    ranks = with_global_row_number(
        parsed.select(*sort_cols).distinct(), sort_cols, "rank"
    ).select("identity", "rank")
    ranked, metrics = materialize_with_metrics(
        parsed.dropDuplicates(["identity"]).join(ranks, "identity"), messages=count("*")
    )

    parents = store(
        _find_parents(
            ranked.select("rank", inline("passages")),
            isqrt(metrics["messages"]) + 1,
            min_share,
        )
    )
    with_roots = _resolve_roots(ranked.select("rank").join(parents, "rank", "left"))
    ordered = with_global_row_number(with_roots, ["root", "depth", "rank"], "place")
    message_ids = ranked.select("rank", "message_id")
    roots = (
        ordered.filter("depth = 0")
        .join(message_ids, "rank")
        .select("root", "place", "message_id")
    )
    parent_ids = lookup(parents, message_ids.toDF("parent", "parent_id"), "parent")
    return (
        lookup(ordered, roots.toDF("root", "first_place", "conversation_id"), "root")
        .withColumn("turn", col("place") - col("first_place"))
        .join(parent_ids, "rank", "left")
        .join(ranked, "rank")
        .select(
            "conversation_id",
            "turn",
            "message_id",
            "parent_id",
            "depth",
            "sent_at",
            "author",
            "text",
            "root",
        )
        .withColumnRenamed("root", "thread")
    )


def build_conversations(
    messages: DataFrame, turns_per_row: int = 1000, min_share: float = MIN_QUOTED_SHARE
) -> DataFrame:
    """Return one row per conversation from :func:`link_replies`, with its ordered ``messages`` in chat format.

    Each message has ``role`` (the author), ``content``, ``message_id`` and ``parent_id``. A conversation with more
    than ``turns_per_row`` turns is split across rows numbered by ``part``.
    """
    message = struct(
        col("author").alias("role"),
        col("text").alias("content"),
        "message_id",
        "parent_id",
    )
    return (
        link_replies(messages, min_share)
        .groupBy(
            "thread",
            "conversation_id",
            floor(col("turn") / turns_per_row).alias("part"),
        )
        .agg(
            sort_array(collect_list(struct("turn", message.alias("message"))))[
                "message"
            ].alias("messages")
        )
        .select(
            "conversation_id",
            "part",
            size("messages").cast("long").alias("n_turns"),
            "messages",
        )
    )


def _find_parents(passages: DataFrame, block_size: int, min_share: float) -> DataFrame:
    """Return the ``rank`` of each message that quotes an earlier one, with the rank of its ``parent``.

    A passage's latest source is looked up within a block of ``block_size`` consecutive messages, falling back to one
    summary row per earlier block. With a block size of sqrt(n) for n messages, this limits the partitions of both
    windows to about sqrt(n) rows.
    """
    is_unquoted = col("level") == 0
    bucketed = passages.withColumns(
        {
            "block": floor(col("rank") / block_size),
            "writer": when(is_unquoted, col("rank")),
        }
    )
    in_block_window = (
        Window.partitionBy("passage", "block")
        .orderBy("rank")
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    prior_blocks_window = (
        Window.partitionBy("passage")
        .orderBy("block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    block_summaries = bucketed.groupBy("passage", "block").agg(
        F.max("writer").alias("writer"), bool_or(~is_unquoted).alias("quoted")
    )
    prior_sources = (
        block_summaries.withColumn("carried", F.max("writer").over(prior_blocks_window))
        .filter("quoted")
        .drop("writer")
    )
    candidates = (
        bucketed.withColumn("nearby", F.max("writer").over(in_block_window))
        .filter(~is_unquoted)
        .join(prior_sources, ["passage", "block"])
        .groupBy("rank", "level", coalesce("nearby", "carried").alias("parent"))
        .agg(F.round(F.sum("weight"), 9).alias("share"))
        .filter(isnotnull("parent") & (col("share") >= min_share))
    )
    return candidates.groupBy("rank").agg(
        F.max(struct(-col("level"), "share", "parent"))["parent"].alias("parent")
    )


def _resolve_roots(messages: DataFrame) -> DataFrame:
    """Compute each message's ``root`` and ``depth`` from its ``rank`` and nullable ``parent``.

    Uses pointer jumping: each iteration doubles the distance covered, and a message drops out once it reaches its root.
    """
    initial_exprs = (
        "nvl(parent, rank) AS root",
        "nvl2(parent, 1L, 0L) AS depth",
        "parent IS NULL AS arrived",
    )
    paths = messages.selectExpr("rank", *initial_exprs)
    resolved = paths.limit(0)
    while True:
        paths, metrics = materialize_with_metrics(paths, open=count_if(~col("arrived")))
        all_paths = resolved.union(paths)
        if not metrics["open"]:
            return all_paths.drop("arrived")
        resolved = all_paths.filter("arrived")
        joined = lookup(
            paths.filter("NOT arrived"),
            all_paths.toDF("root", "further", "more", "ends"),
            "root",
        )
        paths = joined.selectExpr(
            "rank", "further AS root", "depth + more AS depth", "ends AS arrived"
        )
