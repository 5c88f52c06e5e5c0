"""Test generic operators against pure Python reference implementations, and check table operator invariants."""

from collections import defaultdict
from datetime import timedelta
from itertools import pairwise
from random import Random

import pytest
from pyspark.sql.functions import lit

from mailwake.operators import audit, contacts, events
from mailwake.operators.components import connected_components
from mailwake.operators.extracts import filter_any_time_between
from mailwake.operators.ordering import as_of_join, with_global_row_number, sliding_sum
from mailwake.operators.upsert import MergeRule, upsert
from mailwake.schemas import LONG, STRING, TIME, build_schema
from mailwake.session import settings
from mailwake.sources.tables import TableFolder
from tests.builders import NOW, to_utc, make_log_row, values
from tests.comparing import assert_same_rows

NO_COALESCE_SETTINGS = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


@pytest.fixture
def awkward(spark, awkward_folder) -> TableFolder:
    return TableFolder(spark, awkward_folder)


def random_keyed_timestamps(rng: Random, size: int) -> list[tuple]:
    """Return distinct (key, timestamp) pairs on both sides of the Unix epoch, often exact whole seconds apart."""
    offsets = (
        timedelta(seconds=rng.randint(-150, 150), microseconds=rng.choice([0, 0, 1]))
        for _ in range(size)
    )
    return list(
        dict.fromkeys(
            (rng.choice(["a", "a", "b", None]), to_utc("1970-01-01") + offset)
            for offset in offsets
        )
    )


def test_upsert_matches_row_by_row_merge(frames):
    rng = Random(1)
    rules = {
        "newest": MergeRule.OVERWRITE,
        "low": MergeRule.LEAST,
        "high": MergeRule.GREATEST,
        "total": MergeRule.ADD,
    }
    schema = build_schema(key=LONG, fixed=LONG, **dict.fromkeys(rules, LONG), seq=LONG)

    def make_row(key: int | None, seq: int | None) -> dict:
        return {
            "key": key,
            **{name: rng.choice([None, 1, 2, 3]) for name in ("fixed", *rules)},
            "seq": seq,
        }

    target_rows = [make_row(key, None) for key in (None, *range(20))]
    source_rows = [
        make_row(rng.choice([None, 5, 5, 5, *range(10, 30)]), seq)
        for seq in range(-40, 40)
    ]
    expected = {}
    for incoming in target_rows + source_rows:
        if (existing := expected.get(incoming["key"])) is None:
            expected[incoming["key"]] = dict(incoming)
            continue
        existing["newest"] = incoming["newest"]
        for name, agg_func in (("low", min), ("high", max), ("total", sum)):
            non_null_values = [
                value for value in (existing[name], incoming[name]) if value is not None
            ]
            existing[name] = agg_func(non_null_values) if non_null_values else None
    rng.shuffle(source_rows)
    result_df = upsert(
        frames.of(schema, target_rows).drop("seq"),
        frames.of(schema, source_rows),
        ["key"],
        rules,
        ["seq"],
    )
    assert_same_rows(result_df, frames.of(schema, expected.values()).drop("seq"))


def test_upsert_rejects_merge_rule_for_unknown_column(frames):
    with pytest.raises(ValueError, match="totl"):
        upsert(frames.load_log(), frames.load_log(), ["id"], {"totl": MergeRule.ADD})


@pytest.mark.parametrize("size", [0, 1, 500])
def test_global_row_number_follows_byte_order_across_partitions(spark, frames, size):
    texts = [f"{'aZé冬😀 '[number % 6]}{number}" for number in range(size)]
    with settings(spark, NO_COALESCE_SETTINGS):
        numbered_df = with_global_row_number(frames.texts(*texts), ["text"], "place")
    assert values(numbered_df, "place", "text") == list(
        enumerate(sorted(texts, key=str.encode))
    )


def test_pagination_fills_every_page_except_the_last(spark, frames):
    ids_df = frames.texts(*(f"{i:04}" for i in range(250))).toDF("contact_id")
    with settings(spark, NO_COALESCE_SETTINGS):
        pages = values(contacts.with_page_numbers(ids_df))
    assert pages == [(f"{i:04}", i // 100 + 1, i % 100 + 1) for i in range(250)]


@pytest.mark.parametrize("seconds", [(0, 5), (-7, -0.000001), (-3, 4)])
def test_sliding_sum_spans_time_bucket_boundaries(frames, seconds):
    start_offset, end_offset = (timedelta(seconds=offset) for offset in seconds)
    rows = [
        {"key": key, "time": time, "n": n}
        for n, (key, time) in enumerate(random_keyed_timestamps(Random(2), 400))
    ]
    input_df = frames.of(build_schema(key=STRING, time=TIME, n=LONG), rows)
    result_df = sliding_sum(
        input_df, ["key"], "time", "n", (start_offset, end_offset), "s"
    )
    assert values(result_df, "n", "s") == [
        (
            row["n"],
            sum(
                x["n"]
                for x in rows
                if x["key"] == row["key"]
                and start_offset <= x["time"] - row["time"] <= end_offset
            ),
        )
        for row in rows
    ]


def test_as_of_join_matches_latest_row_within_tolerance(frames):
    rng, tolerance = Random(3), timedelta(seconds=5)
    right_rows = [
        {"key": key, "time": time, "mark": n}
        for n, (key, time) in enumerate(random_keyed_timestamps(rng, 150))
    ]
    left_rows = [
        {"key": key, "time": time, "n": n}
        for n, (key, time) in enumerate(2 * random_keyed_timestamps(rng, 300))
    ]

    def find_latest_match(row: dict) -> int | None:
        candidates = [
            x
            for x in right_rows
            if x["key"] == row["key"]
            and x["time"] <= row["time"] <= x["time"] + tolerance
        ]
        return max(candidates, key=lambda x: x["time"])["mark"] if candidates else None

    left_df = frames.of(build_schema(key=STRING, time=TIME, n=LONG), left_rows)
    result_df = as_of_join(
        left_df,
        frames.of(build_schema(key=STRING, time=TIME, mark=LONG), right_rows),
        "key",
        "time",
        tolerance,
    )
    assert values(result_df, "n", "mark") == [
        (row["n"], find_latest_match(row)) for row in left_rows
    ]


def test_connected_components_on_path_star_and_random_graphs(frames):
    rng = Random(4)
    edges = list(pairwise(rng.sample(range(300), 300)))
    edges += [(700, leaf) for leaf in range(300, 700)]
    edges += [
        (rng.randrange(800, 1000), rng.randrange(800, 1000)) for _ in range(130)
    ] * 2 + [(2000, 2000)]
    adjacency = defaultdict(set)
    for src, dst in edges:
        adjacency[src].add(dst)
        adjacency[dst].add(src)
    root_by_node = {}
    for root in sorted(adjacency):
        frontier = {root} - root_by_node.keys()
        while frontier:
            root_by_node |= dict.fromkeys(frontier, root)
            frontier = {
                neighbor for node in frontier for neighbor in adjacency[node]
            } - root_by_node.keys()

    result_df = connected_components(
        frames.of(build_schema(a=LONG, b=LONG), ({"a": a, "b": b} for a, b in edges))
    )
    assert values(result_df) == sorted(
        (node, root) for node, root in root_by_node.items() if node != root
    )


def test_connected_components_is_empty_without_edges(frames):
    assert connected_components(
        frames.of(build_schema(a=STRING, b=STRING), [])
    ).isEmpty()


def test_every_feed_event_is_either_accepted_or_rejected(awkward):
    feed_df = awkward.activity_feed
    profiles_df = awkward.contact_profiles
    accepted_seqs = values(
        events.accept_events(
            feed_df.filter("activity_ts >= '2000-01-01'"), profiles_df
        ),
        "seq",
    )
    assert sorted(
        accepted_seqs + values(events.get_rejected_events(feed_df, profiles_df), "seq")
    ) == values(feed_df, "seq")


@pytest.mark.parametrize("types", [["view"], ["open", "OPEN"], [], "open"])
def test_filter_activity_types_rejects_invalid_types(frames, types):
    with pytest.raises(ValueError):
        events.filter_activity_types(frames.activity_feed(), types)


def test_dedupe_activities_is_idempotent(awkward):
    deduped_df = events.dedupe_activities(awkward.activities).drop("copies")
    assert_same_rows(
        events.dedupe_activities(deduped_df), deduped_df.withColumn("copies", lit(1))
    )


def test_refresh_campaign_codes_is_idempotent(awkward):
    first_run_df = contacts.refresh_campaign_codes(
        awkward.contacts, awkward.contact_profiles, NOW
    )
    second_run_df = contacts.refresh_campaign_codes(
        first_run_df, awkward.contact_profiles, NOW + timedelta(days=1)
    )
    assert_same_rows(
        second_run_df, first_run_df.withColumn("change_kind", lit("unchanged"))
    )


def test_time_filter_returns_all_rows_when_a_bound_is_missing(awkward):
    assert_same_rows(
        filter_any_time_between(awkward.deliveries, ["start_ts"], NOW, None),
        awkward.deliveries,
    )


def test_overdue_export_is_reported_as_interrupted(frames):
    earlier = NOW - timedelta(days=1)
    overdue = NOW - timedelta(hours=3)
    export_times = [
        (overdue, None),
        (overdue, earlier),
        (earlier, overdue),
        (NOW - timedelta(hours=2), None),
        (None, None),
    ]
    rows = (
        make_log_row(
            day,
            "open",
            f"2024-01-0{day}",
            "2024-01-09",
            export_started_at=started_at,
            export_finished_at=finished_at,
        )
        for day, (started_at, finished_at) in enumerate(export_times, 1)
    )
    assert [
        day.day
        for day in values(
            audit.interrupted_exports(frames.load_log(*rows), NOW), "window_from"
        )
    ] == [1, 2]


def test_classify_loads_covers_all_states_and_boundary_cases(frames):
    two_hours_ago = NOW - timedelta(hours=2)
    cases = [
        ("range_conflict", {"window_to": None}),
        (
            "range_conflict",
            {"window_to": to_utc("2024-01-02").date(), "message": "timed out"},
        ),
        ("failed", {"message": " ", "finished_at": NOW}),
        ("completed", {"message": "0", "finished_at": NOW}),
        ("running", {"modified_at": two_hours_ago}),
        ("running", {"started_at": NOW + timedelta(days=1)}),
        (
            "stale_no_progress",
            {
                "started_at": NOW,
                "modified_at": two_hours_ago - timedelta(microseconds=1),
            },
        ),
        ("stale_complete", {"last_event_at": to_utc("2024-01-03")}),
        (
            "stale_resumable",
            {"last_event_at": to_utc("2024-01-02 23:59:59"), "started_at": None},
        ),
    ]
    log_df = frames.load_log(
        *(
            make_log_row(n, "open", "2024-01-01", "2024-01-03", **overrides)
            for n, (_, overrides) in enumerate(cases)
        )
    )
    for requested_end in (None, to_utc("2024-01-03").date()):
        states = values(
            audit.classify_loads(log_df, NOW, wanted_end=requested_end),
            "id",
            "load_state",
        )
        assert states == [(n, state) for n, (state, _) in enumerate(cases)]
