"""Tests that quarantined records are stored unmodified and partitioned by rejection reason."""

import pytest

from mailwake import schemas
from mailwake.plans import quarantine
from tests.builders import raw_event, values
from tests.comparing import assert_same_rows

# All bodies except the first are intentionally malformed.
BODIES = [
    '{"id": "1", "activityDate": "2024-02-01"}',
    '{"id": "2", "activityDate": "soon"}',
    '{"id": "3',
    None,
]


@pytest.mark.parametrize("feed", ["activity", "delivery", "contact"])
def test_malformed_lines_are_quarantined_with_body_and_outcome(
    spark, frames, tmp_path, feed
):
    rows = (
        {"line_id": line_id, "feed": feed, "body": body}
        for line_id, body in enumerate(BODIES)
    )
    lines = frames.of(schemas.LANDED_LINES, rows)
    path = f"{tmp_path}/lines"
    expected = [(2, BODIES[2], "bad_json"), (3, None, "bad_json")]
    if feed == "activity":
        quarantine.read_activity_lines(lines, path)
        expected.insert(0, (1, BODIES[1], "bad_time"))
    elif feed == "delivery":
        quarantine.read_delivery_lines(lines, path)
    else:
        quarantine.read_profile_lines(lines, frames.contacts(), path)
    assert values(spark.read.parquet(path), "line_id", "body", "outcome") == expected


def test_rejected_events_keep_every_column(spark, frames, tmp_path):
    bounce = raw_event(2, "bounce", "2024-02-01", bounce_type="sub_perm")
    feed = frames.activity_feed(
        raw_event(1, "open", "2024-02-01"), bounce, raw_event(3, "open", None)
    )
    quarantine.quarantine_events(feed, frames.profiles(), f"{tmp_path}/events")
    bad_time_dir, bounce_dir = sorted(tmp_path.glob("events/reject_reason=*"))
    assert (bad_time_dir.name, bounce_dir.name) == (
        "reject_reason=bad_time",
        "reject_reason=bounce_without_email",
    )
    assert_same_rows(spark.read.parquet(str(bounce_dir)), frames.activity_feed(bounce))


def make_landed_lines(frames, feed: str, *bodies: str):
    return frames.of(
        schemas.LANDED_LINES,
        ({"line_id": n, "feed": feed, "body": body} for n, body in enumerate(bodies)),
    )


def test_malformed_array_element_does_not_affect_other_elements(frames, tmp_path):
    delivery = make_landed_lines(
        frames,
        "delivery",
        '{"id":"w","recipients":[{"type":"subscriber","id":"c"},"x",null,[1],7]}',
    )
    recipients = quarantine.read_delivery_lines(delivery, f"{tmp_path}/deliveries")
    expected = [
        (1, "subscriber", "c"),
        *((recipient_no, None, None) for recipient_no in (2, 3, 4, 5)),
    ]
    assert (
        values(recipients, "recipient_no", "recipient_type", "recipient_id") == expected
    )
    contact = make_landed_lines(
        frames,
        "contact",
        '{"id":"c","fields":["x",{"fieldId":"f_cell","content":"A"}]}',
    )
    assert values(
        quarantine.read_profile_lines(
            contact, frames.contacts(), f"{tmp_path}/contacts"
        ),
        "cell_cd",
    ) == ["A"]


def test_trailing_content_after_json_object_is_rejected(frames, tmp_path):
    suffixes = [" \n", ",null] junk", ",null", "]", ',{"_digest":"guessed"}]', " {}"]
    lines = make_landed_lines(
        frames, "activity", *(BODIES[0] + suffix for suffix in suffixes)
    )
    outcomes = values(
        quarantine.read_activity_lines(lines, f"{tmp_path}/lines"), "line_id", "outcome"
    )
    assert outcomes == list(enumerate(["ok"] + ["bad_json"] * 5))
