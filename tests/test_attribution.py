"""Check removal effects against a reference Markov chain that is rebuilt and solved iteratively for each message."""

from collections import Counter, defaultdict
from datetime import timedelta
from itertools import chain, groupby, pairwise
from operator import itemgetter
from random import Random

import numpy as np
import pytest

from mailwake.operators.chains import BLOCK_STATES, ConvergenceError
from mailwake.reports.attribution import message_path_attribution
from mailwake.sources.tables import TableFolder
from tests.builders import to_utc, raw_event, values

BEGIN, WON, LOST = object(), object(), object()


def reference_paths(feed_rows: list[dict]) -> list[list]:
    events_by_contact = defaultdict(list)
    for row in feed_rows:
        has_ids = not {row["contact_id"], row["message_id"]} & {None, "", "0"}
        if (
            has_ids
            and row["activity_ts"]
            and row["activity_ts"] >= to_utc("2000-01-01")
        ):
            events_by_contact[row["contact_id"]].append(
                itemgetter("activity_ts", "seq", "activity_type", "message_id")(row)
            )
    paths = []
    for events in events_by_contact.values():
        conversion_ts = min(
            (ts for ts, _, activity_type, _ in events if activity_type == "conversion"),
            default=None,
        )
        opened_ids = [
            message_id
            for ts, _, activity_type, message_id in sorted(events)
            if activity_type == "open" and ts <= (conversion_ts or ts)
        ]
        if opened_ids:
            paths.append(
                [
                    BEGIN,
                    *(message_id for message_id, _ in groupby(opened_ids)),
                    WON if conversion_ts else LOST,
                ]
            )
    return paths


def conversion_probability(
    transition_counts: Counter, removed_message: str | None = None
) -> float:
    """Return the conversion probability after 2**30 steps. The removed message, WON and LOST are absorbing states."""
    state_index = {
        state: i
        for i, state in enumerate({WON, LOST, *chain.from_iterable(transition_counts)})
    }
    matrix = np.zeros((len(state_index), len(state_index)))
    for (source, target), count in transition_counts.items():
        matrix[
            state_index[source],
            state_index[source if source == removed_message else target],
        ] += count
    matrix[state_index[WON], state_index[WON]] = matrix[
        state_index[LOST], state_index[LOST]
    ] = 1
    return np.linalg.matrix_power(matrix / matrix.sum(axis=1, keepdims=True), 2**30)[
        state_index[BEGIN], state_index[WON]
    ]


@pytest.mark.parametrize(
    "tables, block_states",
    [
        ("sample_folder", BLOCK_STATES),
        ("awkward_folder", BLOCK_STATES),
        ("awkward_folder", 3),
    ],
)
def test_remaining_shares_match_reference_implementation(
    spark, request, tables, block_states
):
    feed_df = TableFolder(spark, request.getfixturevalue(tables)).activity_feed
    paths = reference_paths(feed_df.toArrow().to_pylist())
    transition_counts = Counter(
        transition for path in paths for transition in pairwise(path)
    )
    path_counts = Counter(
        message_id for path in paths for message_id in set(path[1:-1])
    )
    baseline_probability = conversion_probability(transition_counts)
    assert values(message_path_attribution(feed_df, block_states)) == [
        (
            message_id,
            count,
            pytest.approx(
                conversion_probability(transition_counts, message_id)
                / baseline_probability,
                abs=1e-9,
            ),
        )
        for message_id, count in sorted(path_counts.items())
    ]


@pytest.mark.parametrize(
    "last_type, shares", [("conversion", (0, 1)), ("click", (None, None))]
)
def test_remaining_share_for_full_effect_zero_effect_and_no_conversions(
    frames, last_type, shares
):
    feed_df = frames.activity_feed(
        raw_event(1, "open", "2024-02-01"),
        raw_event(2, last_type, "2024-02-01"),
        raw_event(3, "open", "2024-02-01", "C2", message_id="M2"),
    )
    assert values(message_path_attribution(feed_df)) == [
        ("M1", 1, shares[0]),
        ("M2", 1, shares[1]),
    ]


def test_solves_large_sparse_chain_across_blocks(frames):
    rng, rows = Random(1), []
    for i in range(2400):
        activity_ts = to_utc("2020-01-01") + timedelta(days=i // 2)
        opened_messages = [i // 2, *(i // 2 + rng.randint(-2, 2) for _ in range(2))]
        activity_types = ["open"] * len(opened_messages) + ["conversion"] * (
            rng.random() < 0.3
        )
        for activity_type, message in zip(activity_types, [*opened_messages, 0]):
            rows.append(
                raw_event(
                    len(rows),
                    activity_type,
                    activity_ts,
                    f"C{i}",
                    message_id=f"M{message}",
                )
            )
    feed_df = frames.activity_feed(*rows)
    shares = dict(
        values(message_path_attribution(feed_df), "message_id", "remaining_share")
    )
    transition_counts = Counter(
        transition for path in reference_paths(rows) for transition in pairwise(path)
    )
    baseline_probability = conversion_probability(transition_counts)
    assert len(shares) >= 1200
    for message in ("M253", "M1199"):
        assert shares[message] == pytest.approx(
            conversion_probability(transition_counts, message) / baseline_probability,
            abs=1e-9,
        )
    with pytest.raises(ConvergenceError):
        message_path_attribution(feed_df, max_passes=2)
