"""Tests for reconstructing email threads from quoted text. All messages are synthetic."""

import textwrap
from collections import Counter
from random import Random

import pytest

from mailwake.llm.quotations import build_conversations, link_replies
from mailwake.llm.quotations.parsing import split_quote_levels
from tests.builders import values
from tests.llm.corpus import (
    random_text,
    collect_records,
    table,
    add_conflicting_columns,
)

MESSAGES_SCHEMA = "message_id long, sent_at long, author string, text string"


def quote_as_reply(text: str) -> str:
    return "On Monday, someone wrote:\n" + textwrap.indent(text, "> ", lambda _: True)


@pytest.mark.parametrize(
    "message, levels",
    [
        (
            "Ann wrote:\n> Bo wrote:\n> > one\n>>more\n> two\n\nthree",
            {0: "three", 1: "two", 2: "one\nmore"},
        ),
        (
            "> one\r\nyes\r\n> two\r\nno\r\n\r\n\r\n  so",
            {0: "yes\n\nno\n\n\n  so", 1: "one\n\ntwo"},
        ),
        (
            "two\n\n-----Original Message-----\nFrom: Bo\nTo: Ann\n\none\n> zero",
            {0: "two", 1: "one", 2: "zero"},
        ),
        (
            "> two\n> --- Original Message ---\n> one\nthree",
            {0: "three", 1: "two", 2: "one"},
        ),
        (
            "She wrote:\nthat 2 > 1\nFrom: here",
            {0: "She wrote:\nthat 2 > 1\nFrom: here"},
        ),
        (" \n>\n", {}),
    ],
)
def test_splits_message_by_quote_level(message, levels):
    assert split_quote_levels(message) == levels


def test_recovers_reply_trees_from_trimmed_and_rewrapped_quotes(spark):
    rng = Random(1)
    bodies = []
    parents = []
    roots = []
    depths = []
    rows = []
    for message_id in range(400):
        bodies.append(f"{random_text(rng, 12)}. {random_text(rng, 12)}? Kind regards.")
        parent = (
            message_id - 1
            if 0 < message_id < 70
            else rng.randrange(message_id) if message_id % 9 else None
        )
        parents.append(parent)
        roots.append(message_id if parent is None else roots[parent])
        depths.append(0 if parent is None else depths[parent] + 1)
        excerpt = (
            ""
            if parent is None
            else rng.choice([bodies[parent].upper(), bodies[parent].partition(". ")[2]])
        )
        rows.append(
            (
                message_id,
                message_id // 3,
                "someone",
                f"{quote_as_reply(textwrap.fill(excerpt, 30)) * bool(excerpt)}\n{bodies[-1]}",
            )
        )
    linked_df = link_replies(table(spark, MESSAGES_SCHEMA, rng.sample(rows, len(rows))))
    columns = ("message_id", "parent_id", "conversation_id", "depth", "text")
    assert values(linked_df, *columns) == list(
        zip(range(400), parents, roots, depths, bodies)
    )
    expected_order = sorted(
        (n for n in range(400) if roots[n] == 0), key=lambda n: depths[n]
    )
    assert values(
        linked_df.filter("conversation_id = 0"), "turn", "message_id"
    ) == list(enumerate(expected_order))


def test_parents_match_brute_force_reference(spark):
    rng = Random(3)
    sentence_pool = [random_text(rng, rng.randint(1, 6)) for _ in range(25)]
    messages = [
        [rng.sample(sentence_pool, rng.randint(1, 3)) for _ in range(rng.randint(1, 3))]
        for _ in range(300)
    ]

    def render_message(levels: list[list[str]]) -> str:
        return f"{quote_as_reply(render_message(levels[1:])) if levels[1:] else ''}\n{'. '.join(levels[0])}."

    def get_passage_weights(levels: list[list[str]]) -> dict:
        sentence_weights = {
            sentence: (len(sentence) + 1) / (len(" ".join(levels[0])) + 1)
            for sentence in levels[0]
        }
        return {**sentence_weights, str(levels[:2]): 3, str(levels[:1]): 1}

    def find_parent(message_id: int) -> int | None:
        for level in range(1, len(messages[message_id])):
            votes = Counter()
            for passage, weight in get_passage_weights(
                messages[message_id][level:]
            ).items():
                votes[
                    max(
                        (
                            n
                            for n in range(message_id)
                            if passage in get_passage_weights(messages[n])
                        ),
                        default=-1,
                    )
                ] += weight
            if candidates := [
                (round(score, 9), n)
                for n, score in votes.items()
                if n >= 0 and round(score, 9) >= 0.5
            ]:
                return max(candidates)[1]
        return None

    linked_df = link_replies(
        table(
            spark,
            MESSAGES_SCHEMA,
            (
                (n, n, "someone", render_message(message))
                for n, message in enumerate(messages)
            ),
        )
    )
    assert values(linked_df, "message_id", "parent_id") == [
        (n, find_parent(n)) for n in range(len(messages))
    ]


def test_handles_ambiguous_and_missing_parents(spark):
    texts = [
        "Shall we meet?",
        "Is the report done?",
        quote_as_reply("Shall we meet?") + "\nYes.",
        quote_as_reply("Is the report done?") + "\nYes.",
        quote_as_reply(quote_as_reply("Shall we meet?") + "\nYes.")
        + "\nThe deeper level tells which one.",
        quote_as_reply("Yes.") + "\nWithout it, the latest is meant.",
        quote_as_reply(quote_as_reply("Shall we meet?") + "\nThis reply is lost.")
        + "\nIts parent stands in.",
        quote_as_reply("Yes. But nobody here ever wrote the rest of this.")
        + "\nToo little matches.",
        quote_as_reply("Only said later.") + "\nNo link points forward.",
        "Only said later.",
    ]
    linked_df = link_replies(
        table(
            spark,
            MESSAGES_SCHEMA,
            ((n, n, "someone", text) for n, text in enumerate(texts)),
        )
    )
    assert values(linked_df, "message_id", "parent_id") == list(
        enumerate([None, None, 0, 1, 2, 3, 0, None, None, None])
    )


def test_handles_edge_case_rows_and_splits_long_conversations(spark):
    long_text = random_text(Random(2), 100_000)
    rows = [
        (None, None, None, long_text),
        (1, 5, "a", None),
        (2, 5, "b", ""),
        (2, 5, "b", ""),
    ]
    rows += [
        (message_id, 5, "c", f"{quote_as_reply(long_text)}\nreply {message_id}")
        for message_id in (5, 4, 3, 3)
    ]
    messages_df = add_conflicting_columns(
        table(spark, MESSAGES_SCHEMA, rows),
        "rank",
        "turn",
        "passages",
        "conversation_id",
    )
    conversations = collect_records(
        build_conversations(messages_df, turns_per_row=3), "conversation_id", "part"
    )
    assert [
        (row["conversation_id"], [turn["content"] for turn in row["messages"]])
        for row in conversations
    ] == [
        *[(None, [long_text, "reply 3", "reply 4"]), (None, ["reply 5"])],
        *[(1, [""]), (2, [""])],
    ]


def test_empty_input_returns_no_conversations(spark):
    assert build_conversations(table(spark, MESSAGES_SCHEMA, [])).isEmpty()
